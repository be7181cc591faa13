WITH points AS (
    SELECT device_id, metric, round(cum_pulse_h, 3) AS hours, arg_max(reading, run_no) AS level
    FROM {{device_measurements}} WHERE reading IS NOT NULL AND cum_pulse_h IS NOT NULL GROUP BY ALL
), segments AS (
    SELECT *, lead(hours) OVER series AS next_hours, lead(level) OVER series AS next_level
    FROM points WINDOW series AS (PARTITION BY device_id, metric ORDER BY hours)
)
SELECT device_id, metric, checkpoint_h,
       CASE WHEN hours = checkpoint_h THEN level
            ELSE level + (next_level - level) * (checkpoint_h - hours) / (next_hours - hours) END
                AS reading,
       hours <> checkpoint_h AS interpolated
FROM (SELECT *, unnest([24, 168, 500, 1000]) AS checkpoint_h FROM segments)
WHERE hours = checkpoint_h OR (hours < checkpoint_h AND checkpoint_h < next_hours)
