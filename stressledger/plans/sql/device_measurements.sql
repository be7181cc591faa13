SELECT device_id, run_no, metric, model, lot, wafer_id, run_date, cum_pulse_h, cum_dc_min,
       result_file, seq, recipe, value, coalesce(meas, value) AS reading
FROM {{device_timeline}} JOIN {{map_readings}} USING (result_file, seq)
