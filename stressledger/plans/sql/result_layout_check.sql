WITH sheet_rows AS (
    SELECT *, CASE WHEN number = floor(number) THEN try_cast(number AS INTEGER) END AS seq
    FROM (SELECT *, CASE WHEN regexp_full_match(label,
        ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                              AND isfinite(try_cast(label AS DOUBLE))
                                  THEN try_cast(label AS DOUBLE) END AS number
          FROM {{shared/result_sheet_rows}})
), repeats AS (
    SELECT *, count(*) OVER (PARTITION BY src_file, label) > 1 AS label_repeats,
           count(*) OVER (PARTITION BY src_file, seq) > 1 AS seq_repeats
    FROM sheet_rows
), sheets AS (
    FROM {{shared/result_sheets}}
), step_counts AS (
    SELECT src_file, count(col_no) AS n_steps, count(*) FILTER (item = 'DELAY') AS n_delay_steps,
           count(col_no) - count(step_no) AS n_bad_steps
    FROM sheets LEFT JOIN {{shared/result_sheet_steps}} USING (src_file) WHERE header_ok
    GROUP BY src_file
), row_counts AS (
    SELECT src_file, 7 - count(DISTINCT label) FILTER (is_attribute) AS n_missing_attributes,
           count(DISTINCT label) FILTER (is_attribute AND label_repeats) AS n_repeated_attributes,
           count(*) FILTER (is_device) AS n_devices,
           count(*) FILTER (is_device AND label IS NULL) AS n_unlabelled,
           count(label) FILTER (is_device AND seq IS NULL) AS n_bad_labels,
           count(DISTINCT seq) FILTER (seq_repeats) AS n_repeated_seq
    FROM sheets LEFT JOIN repeats USING (src_file) WHERE header_ok GROUP BY src_file
)
SELECT * EXCLUDE (result_file)
FROM sheets LEFT JOIN step_counts USING (src_file) LEFT JOIN row_counts USING (src_file)
