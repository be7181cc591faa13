SELECT row_number() OVER (ORDER BY src_file, src_row, src_col) - 1 AS row_index,
       nullif(result_file, '') AS result_file, nullif(recipe, '') AS recipe, seq, step_no,
       nullif(item, '') AS item, value, nullif(COLUMNS('_limit|bias'), '')
FROM {{clean_readings}}
