WITH readings AS (
    SELECT DISTINCT *, lot || '_' || serial AS device_id, try_cast(value_text AS DOUBLE) AS number
    FROM repeat_readings
    WHERE item <> 'DELAY' AND tester IS NOT NULL AND socket_no IS NOT NULL
      AND regexp_full_match(value_text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
), runs AS (
    FROM {{runs_by_load_time}}
)
SELECT device_id, recipe, step_no, metric, tester, socket_no,
       (SELECT count(*) FROM runs
        WHERE runs.device_id = readings.device_id AND load_time < measured_at) AS stage,
       CASE WHEN item IN ('IGSS', 'IDSS') THEN abs(number) ELSE number END
       * CASE WHEN metric IN ('Ron+', 'Ron-') THEN 1000 ELSE 1 END AS value
FROM readings JOIN (SELECT DISTINCT * FROM item_map) USING (recipe, step_no, item)
WHERE device_id IS NOT NULL AND metric IS NOT NULL AND isfinite(number)
