SELECT device_id, run_no, metric, cum_pulse_h, result_file, seq, value, reading
FROM {{device_measurements}}
