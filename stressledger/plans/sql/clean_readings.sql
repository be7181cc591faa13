SELECT result_file, src_row, src_col, src_file, recipe, seq, step_no, item, value,
       min_limit, max_limit, bias1, bias2, bias3, bias4
FROM {{shared/chosen_reading_rows}} WHERE NOT quarantined
