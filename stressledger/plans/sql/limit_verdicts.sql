WITH readings AS (FROM {{clean_readings}} WHERE seq IS NOT NULL)
SELECT result_file, seq, count(*) AS n_readings, count(*) FILTER (is_judged) AS n_judged,
       count(*) FILTER (is_failed) AS n_failed,
       CASE WHEN n_failed > 0 THEN 'fail' WHEN n_judged > 0 THEN 'pass'
           ELSE 'untested' END AS verdict,
       first(item ORDER BY src_col, src_row) FILTER (is_failed) AS failed_item
FROM {{shared/limit_checks}} GROUP BY result_file, seq
