WITH used AS (
    SELECT label, min(src_file) AS first_file, arg_min(col_no, src_file) AS first_column,
           count(DISTINCT src_file) AS n_files,
           count(cell_text) FILTER (row_no > label_row) AS n_filled,
           count(cell_number) FILTER (row_no > label_row) AS n_numeric
    FROM {{shared/ticket_labels}} JOIN ticket_cells USING (src_file, col_no)
    WHERE label NOT IN ('header', '↓') GROUP BY label
)
SELECT label AS column_label,
       (row_number() OVER (ORDER BY first_file, first_column) - 1)::INTEGER AS column_index,
       first_file, n_files, n_filled, n_numeric
FROM used
