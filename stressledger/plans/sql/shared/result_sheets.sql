SELECT src_file, string_split(src_file, '/')[-1] AS result_file,
       max(cell_text) FILTER (row_no = 2 AND col_no = 2) AS recipe,
       count(*) FILTER (row_no = 8 AND col_no = 1 AND cell_text = 'MEASURE #:') > 0 AS header_ok
FROM result_cells GROUP BY src_file
