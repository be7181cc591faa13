WITH timeline AS (
    FROM {{device_timeline}}
), devices AS (
    FROM (SELECT device_id, model, lot, wafer_id, result_file, seq FROM timeline WHERE run_no = 0)
    JOIN (SELECT device_id, max(run_no) AS runs, sum(timer_h) AS hours FROM timeline GROUP BY ALL)
        USING (device_id)
    LEFT JOIN (SELECT result_file, seq, verdict FROM {{limit_verdicts}}) USING (result_file, seq)
    LEFT JOIN (SELECT device_id, failed FROM {{device_lifetimes}}) USING (device_id)
)
SELECT ['wafer', 'lot', 'model', 'all'][1 + grouping(model) + grouping(lot) + grouping(wafer_id)]
       AS grain,
       model, lot, wafer_id, count(*) AS n_devices, sum(runs)::BIGINT AS n_runs,
       coalesce(sum(hours), 0) AS pulse_hours, count(*) FILTER (verdict = 'fail') AS n_bad_fresh,
       count(failed) AS n_tested, count(*) FILTER (failed) AS n_failed,
       1 - n_failed / nullif(n_tested, 0) AS survived_share
FROM devices GROUP BY ROLLUP (model, lot, wafer_id) HAVING count(*) > 0
