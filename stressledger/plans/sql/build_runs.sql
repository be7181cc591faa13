SELECT device_id, run_no, src_file, src_row, run_date, model, lot, serial, group_id, wafer_id,
       wafer_no, level_no, chip_no, init_recipe, init_file, init_seq, loaded_at, pulse_us, freq_khz,
       timer_h, duty, dc_min, cum_pulse_h, cum_dc_min, after_recipe, after_file, after_seq
FROM {{shared/runs_with_notes}}
