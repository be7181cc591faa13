SELECT device_id, run_no, row_index, src_file, src_row, run_date, model, lot, wafer_id, loaded_at,
       timer_h, duty, dc_min, cum_pulse_h, cum_dc_min, ticket_recipe, result_file, seq
FROM {{shared/timeline_with_notes}}
