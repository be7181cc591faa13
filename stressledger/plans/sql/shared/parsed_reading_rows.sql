SELECT *, CASE WHEN label_number = floor(label_number)
       THEN try_cast(label_number AS INTEGER) END AS seq
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(seq_label,
               ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(try_cast(seq_label AS DOUBLE))
                         THEN try_cast(seq_label AS DOUBLE) END AS label_number,
           CASE WHEN regexp_full_match(value_text,
               ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                     AND isfinite(try_cast(value_text AS DOUBLE))
                         THEN try_cast(value_text AS DOUBLE) END AS value
    FROM reading_rows
)
