SELECT device_id, run_no, src_file, src_row, run_date, loaded_at, timer_h, dc_min,
       cum_pulse_h, cum_dc_min, after_file, after_seq
FROM {{build_runs}}
