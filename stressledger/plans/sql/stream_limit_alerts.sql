WITH readings AS (FROM {{shared/parsed_reading_rows}} WHERE item IS DISTINCT FROM 'DELAY')
SELECT src_file, src_row, count(*) OVER device AS n_failed, seq_label, step_no, item, value
FROM {{shared/limit_checks}} WHERE is_failed
WINDOW device AS (PARTITION BY src_file, src_row) QUALIFY src_col = min(src_col) OVER device
