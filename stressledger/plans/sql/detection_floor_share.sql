SELECT model, metric, run_no, count(*) AS n_devices,
       count(*) FILTER (value < CASE WHEN contains(metric, 'IGSS') THEN 4.00e-8 ELSE 3.04e-8 END)
           AS n_below,
       n_below / n_devices AS share_below, geomean(reading) AS geo_mean, max(reading) AS max_reading
FROM {{device_measurements}} WHERE value IS NOT NULL AND regexp_matches(metric, 'I[DG]SS')
GROUP BY model, metric, run_no
