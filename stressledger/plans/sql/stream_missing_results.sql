SELECT *, CASE WHEN result_at IS NULL THEN 'missing'
               WHEN result_at > named_at + INTERVAL 24 HOURS THEN 'late'
                   ELSE 'on_time' END AS status
FROM (SELECT after_file AS result_file, min(saved_at) AS named_at FROM {{shared/cleaned_tickets}}
      WHERE device_id IS NOT NULL AND after_file IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT result_file, min(saved_at) AS result_at FROM reading_rows GROUP BY ALL)
    USING (result_file)
