WITH chosen AS (
    FROM {{shared/result_sheets}} QUALIFY src_file = min(src_file) OVER (PARTITION BY result_file)
), reading_rows AS (
    SELECT *, row_no AS src_row, col_no AS src_col, label AS seq_label, cell_text AS value_text
    FROM chosen JOIN {{shared/result_sheet_rows}} USING (src_file)
    JOIN {{shared/result_sheet_steps}} USING (src_file)
    LEFT JOIN result_cells USING (src_file, row_no, col_no)
    WHERE header_ok AND is_device
)
FROM {{clean_readings}}
