WITH series AS (
    SELECT device_id, tester, metric, count(*) AS n,
           CASE WHEN min(value) = max(value) THEN 0 ELSE stddev_samp(value) END AS sd
    FROM {{shared/specimen_values}}
    GROUP BY device_id, recipe, step_no, metric, stage, tester, socket_no HAVING n > 1
)
SELECT tester, metric, count(DISTINCT device_id) AS n_devices, count(*) AS n_series,
       sum(n)::BIGINT AS n_values, sqrt(sum(sd * sd * (n - 1)) / sum(n - 1)) AS pooled_sd,
       median(sd) AS median_sd
FROM series GROUP BY tester, metric
