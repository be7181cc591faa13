WITH ticket_rows AS (
    FROM {{scan_ticket_sheets}}
), sheet_readings AS (
    FROM {{build_readings}}
), reading_rows AS (
    SELECT * EXCLUDE (seq, value), seq::TEXT AS seq_label, value::TEXT AS value_text
    FROM sheet_readings
)
SELECT device_id, run_no, model, lot, serial, src_file, src_row, metric, value
FROM {{shared/timeline_with_notes}} LEFT JOIN {{map_readings}} USING (result_file, seq)
