WITH winners AS (
    SELECT result_file
    FROM (SELECT result_file, min(src_file) AS batch_path FROM {{shared/result_sheets}}
        GROUP BY ALL)
    LEFT JOIN (SELECT result_file, min(src_file) AS archive_path FROM reading_rows GROUP BY ALL)
        USING (result_file)
    WHERE archive_path IS NULL OR batch_path <= archive_path
)
SELECT *, 'archive' AS origin FROM {{clean_readings}} ANTI JOIN winners USING (result_file)
UNION ALL SELECT *, 'batch' FROM {{build_readings}} SEMI JOIN winners USING (result_file)
