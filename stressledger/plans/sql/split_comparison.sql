WITH levels AS (
    SELECT wafer_id, level_no, run_no, metric, count(*) AS n_devices, avg(ratio) AS mean_ratio,
           median(ratio) AS median_ratio
    FROM {{drift_from_baseline}} JOIN {{build_runs}} USING (device_id, run_no)
    WHERE ratio IS NOT NULL AND wafer_id IS NOT NULL AND level_no IS NOT NULL GROUP BY ALL
)
SELECT *, first(level_no) OVER wafer AS control_level,
       median_ratio / nullif(first(median_ratio) OVER wafer, 0) AS vs_control
FROM levels WINDOW wafer AS (PARTITION BY wafer_id, run_no, metric ORDER BY level_no)
