SELECT *, n_files = max(n_files) OVER (PARTITION BY recipe, step_no) AS usual
FROM (
    SELECT recipe, step_no, item, min_limit, max_limit, bias1, bias2, bias3, bias4,
           count(DISTINCT src_file) AS n_files, count(*) AS n_readings,
           min(saved_at)::DATE AS first_day, max(saved_at)::DATE AS last_day
    FROM reading_rows GROUP BY ALL
)
