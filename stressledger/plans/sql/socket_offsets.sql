WITH levels AS (
    SELECT device_id, recipe, step_no, metric, stage, tester, socket_no, median(value) AS level
    FROM {{shared/specimen_values}} GROUP BY ALL
), compared AS (
    SELECT *, median(level) OVER specimen AS consensus, count(*) OVER specimen AS n_sites
    FROM levels WINDOW specimen AS (PARTITION BY device_id, recipe, step_no, metric, stage)
)
SELECT tester, socket_no, metric, count(*) AS n_specimens,
       quantile_cont(level / consensus, 0.25) AS q1_ratio,
       quantile_cont(level / consensus, 0.5) AS median_ratio,
       quantile_cont(level / consensus, 0.75) AS q3_ratio
FROM compared WHERE n_sites >= 3 AND consensus <> 0 GROUP BY ALL
