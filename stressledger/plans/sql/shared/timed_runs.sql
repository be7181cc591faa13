SELECT r.*, CASE WHEN time_known THEN epoch(load_time) END AS starts,
       starts + round(timer_h * 3600) AS ends
FROM {{shared/runs_with_notes}} r JOIN {{runs_by_load_time}} USING (device_id, run_no)
