SELECT *, bool_or(seq_label IS NOT NULL AND seq IS NULL)
       OVER (PARTITION BY result_file) AS quarantined
FROM (FROM {{shared/parsed_reading_rows}}
    QUALIFY src_file = min(src_file) OVER (PARTITION BY result_file))
WHERE item IS DISTINCT FROM 'DELAY'
