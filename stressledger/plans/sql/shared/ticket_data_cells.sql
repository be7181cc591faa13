WITH labels AS (
    FROM {{shared/ticket_labels}}
), filled AS (
    SELECT *, CASE WHEN regexp_full_match(cell_text,
        ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                        AND isfinite(try_cast(cell_text AS DOUBLE))
                            THEN try_cast(cell_text AS DOUBLE) END AS number,
           CASE WHEN number = floor(number) THEN try_cast(number AS INTEGER) END AS whole
    FROM ticket_cells JOIN (SELECT DISTINCT src_file, label_row FROM labels) USING (src_file)
    WHERE cell_text IS NOT NULL AND row_no > label_row
)
FROM filled LEFT JOIN labels USING (src_file, label_row, col_no)
