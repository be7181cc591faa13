WITH setups AS (
    SELECT device_id, metric, run_no, [min_limit, max_limit, bias1, bias2, bias3, bias4] AS setup
    FROM {{device_timeline}} JOIN {{map_readings}} USING (result_file, seq)
), paired AS (
    SELECT *, lag(run_no) OVER series AS previous_run_no, lag(setup) OVER series AS previous_setup
    FROM setups WINDOW series AS (PARTITION BY device_id, metric ORDER BY run_no)
)
FROM (
    SELECT device_id, metric, run_no,
           unnest(['min_limit', 'max_limit', 'bias1', 'bias2', 'bias3', 'bias4']) AS field_name,
           previous_run_no, unnest(previous_setup) AS old_text, unnest(setup) AS new_text
    FROM paired WHERE previous_run_no IS NOT NULL
)
WHERE old_text IS DISTINCT FROM new_text
