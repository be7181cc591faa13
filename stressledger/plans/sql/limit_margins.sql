WITH readings AS (
    SELECT model, metric, min_limit, max_limit, count(*) AS n_devices, median(value) AS median,
           (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) / 1.35 AS robust_sd
    FROM {{device_timeline}} JOIN {{map_readings}} USING (result_file, seq)
    WHERE run_no = 0 AND value IS NOT NULL GROUP BY ALL HAVING n_devices >= 20 AND robust_sd > 0
), limits AS (
    FROM {{shared/limit_values}}
)
SELECT r.* EXCLUDE (unit),
       least(high.bound * unit - median, median - low.bound * unit) / (3 * robust_sd) AS cpk
FROM (SELECT *, if(metric IN ('Ron+', 'Ron-'), 1000, 1) AS unit FROM readings) r
LEFT JOIN limits low ON low.text = min_limit LEFT JOIN limits high ON high.text = max_limit
