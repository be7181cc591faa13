SELECT result_file, seq, metric, count(*) AS n_pairs, count(DISTINCT value) AS n_values,
       CASE WHEN count(DISTINCT src_row) > 1 THEN 'repeated_seq'
            WHEN count(DISTINCT src_col) > 1 THEN 'several_steps'
                ELSE 'repeated_map_row' END AS cause
FROM {{shared/paired_readings}} GROUP BY result_file, seq, metric HAVING count(*) > 1
