WITH mapped AS (FROM {{map_readings}})
SELECT row_index, device_id, '''' || serial AS serial, run_no, cum_pulse_h, idss_600v_meas,
       value AS ron_pos, nullif(COLUMNS('_limit|bias'), '')
FROM {{shared/timeline_with_notes}}
LEFT JOIN (FROM mapped WHERE metric = 'Ron+') USING (result_file, seq)
LEFT JOIN (SELECT result_file, seq, meas AS idss_600v_meas FROM mapped WHERE metric = 'IDSS_600V')
    USING (result_file, seq)
