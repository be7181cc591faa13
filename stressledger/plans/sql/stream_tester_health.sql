SELECT window_start, recipe, count(*) AS n_readings, count(*) - count(value_text) AS n_blank,
       count(*) FILTER (value_text = 'untest') AS n_untested,
       count(*) FILTER (value_text <> 'untest' AND value IS NULL) AS n_garbled,
       (n_blank + n_untested + n_garbled) / n_readings AS lost_share
FROM (SELECT *, saved_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM {{shared/parsed_reading_rows}})
WHERE item IS DISTINCT FROM 'DELAY' GROUP BY window_start, recipe
