WITH steps AS (
    SELECT src_file, col_no,
           CASE WHEN regexp_full_match(cell_text,
               ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(try_cast(cell_text AS DOUBLE))
                         THEN try_cast(cell_text AS DOUBLE) END AS number
    FROM result_cells WHERE row_no = 8 AND col_no >= 3
), attributes AS (
    FROM (SELECT src_file, label, min(row_no) AS row_no FROM {{shared/result_sheet_rows}}
        WHERE is_attribute GROUP BY ALL)
    JOIN result_cells USING (src_file, row_no)
)
SELECT src_file, col_no, CASE WHEN number = floor(number)
       THEN try_cast(number AS INTEGER) END AS step_no,
       max(cell_text) FILTER (label = 'ITEM NAME:') AS item,
       max(cell_text) FILTER (label = 'MIN LIMIT:') AS min_limit,
       max(cell_text) FILTER (label = 'MAX LIMIT:') AS max_limit,
       max(cell_text) FILTER (label = 'BIAS 1:') AS bias1,
           max(cell_text) FILTER (label = 'BIAS 2:') AS bias2,
       max(cell_text) FILTER (label = 'BIAS 3:') AS bias3,
           max(cell_text) FILTER (label = 'BIAS 4:') AS bias4
FROM steps LEFT JOIN attributes USING (src_file, col_no) GROUP BY src_file, col_no, number
