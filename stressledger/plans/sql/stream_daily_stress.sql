SELECT run_date, rack, count(*) AS n_runs, count(DISTINCT device_id) AS n_devices,
       sum(timer_h) AS pulse_hours, sum(dc_min) AS dc_minutes
FROM {{shared/runs_with_notes}} GROUP BY run_date, rack
