WITH checked AS (
    SELECT *, round(cum_pulse_h, 3) AS hours FROM {{device_timeline}}
    JOIN {{limit_verdicts}} USING (result_file, seq)
), endings AS (
    FROM checked WHERE run_no > 0 AND hours > 0 AND verdict IN ('pass', 'fail')
    QUALIFY row_number() OVER (PARTITION BY device_id
                               ORDER BY verdict = 'pass', if(verdict = 'fail', run_no, -run_no)) = 1
)
SELECT device_id, fresh.model, fresh.lot, e.verdict = 'fail' AS failed, e.run_no AS end_run_no,
       e.hours, e.failed_item
FROM checked fresh JOIN endings e USING (device_id)
WHERE fresh.run_no = 0 AND fresh.verdict = 'pass'
