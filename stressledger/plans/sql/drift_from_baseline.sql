SELECT device_id, run_no, metric, model, cum_pulse_h, cum_dc_min, reading,
       max(reading) FILTER (run_no = 0) OVER series AS baseline,
           reading / nullif(baseline, 0) AS ratio,
       lag(run_no) OVER series AS previous_run_no,
           reading / nullif(lag(reading) OVER series, 0) AS step_ratio
FROM {{device_measurements}} WHERE reading IS NOT NULL
WINDOW series AS (PARTITION BY device_id, metric ORDER BY run_no) QUALIFY run_no > 0
