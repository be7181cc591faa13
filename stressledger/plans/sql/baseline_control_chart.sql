WITH weeks AS (
    SELECT model, metric, date_trunc('week', run_date)::DATE AS week_start, count(*) AS n_devices,
           median(value) AS week_median
    FROM {{device_measurements}} WHERE run_no = 0 AND value IS NOT NULL GROUP BY ALL
), charted AS (
    SELECT *, list(week_median) OVER (PARTITION BY model, metric ORDER BY week_start
                                      ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS history
    FROM weeks
)
SELECT * EXCLUDE (history), CASE WHEN len(history) = 8 THEN list_avg(history) END AS centre,
       CASE WHEN len(history) = 8
           THEN if(list_unique(history) = 1, 0, list_stddev_samp(history)) END AS spread,
       spread > 0 AND abs(week_median - centre) > 3 * spread AS out_of_control
FROM charted
