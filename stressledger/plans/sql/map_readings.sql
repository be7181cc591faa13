WITH pairs AS (
    FROM {{shared/paired_readings}}
), converted AS (
    SELECT * REPLACE (CASE WHEN item IN ('IGSS', 'IDSS') THEN abs(value) ELSE value END
                      * CASE WHEN metric IN ('Ron+', 'Ron-') THEN 1000 ELSE 1 END AS value)
    FROM pairs
    WHERE result_file NOT IN (SELECT result_file FROM pairs GROUP BY result_file, seq, metric
        HAVING count(*) > 1)
)
SELECT result_file, seq, metric, recipe, step_no, item, value,
       CASE WHEN value IS NULL THEN NULL
            WHEN contains(metric, 'IGSS') THEN greatest(value, 4.00e-8)
            WHEN contains(metric, 'IDSS') THEN greatest(value, 3.04e-8) END AS meas,
       min_limit, max_limit, bias1, bias2, bias3, bias4
FROM converted
