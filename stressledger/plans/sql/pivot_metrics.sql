SELECT result_file, seq, count(*) AS n_metrics,
       max(cond) FILTER (metric = 'IDSS_600V') AS idss_600v_cond,
       max(value) FILTER (metric = 'IDSS_600V') AS idss_600v,
       max(meas) FILTER (metric = 'IDSS_600V') AS idss_600v_meas,
       max(cond) FILTER (metric = 'IGSS+') AS igss_pos_cond,
       max(value) FILTER (metric = 'IGSS+') AS igss_pos,
       max(meas) FILTER (metric = 'IGSS+') AS igss_pos_meas,
       max(cond) FILTER (metric = 'Ron+') AS ron_pos_cond,
       max(value) FILTER (metric = 'Ron+') AS ron_pos,
       max(cond) FILTER (metric = 'Ron-') AS ron_neg_cond,
       max(value) FILTER (metric = 'Ron-') AS ron_neg
FROM (SELECT *, concat_ws('|', coalesce(min_limit, ''), coalesce(max_limit, ''),
    coalesce(bias1, ''),
                          coalesce(bias2, ''), coalesce(bias3, ''), coalesce(bias4, '')) AS cond
      FROM {{map_readings}})
GROUP BY result_file, seq
