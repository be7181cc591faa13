WITH fresh AS (
    FROM {{device_measurements}} WHERE run_no = 0 AND value IS NOT NULL
), lots AS (
    SELECT lot, metric, median(value) AS lot_median,
           (quantile_cont(value, 0.75) - quantile_cont(value, 0.25)) / 1.35 AS robust_sd
    FROM fresh GROUP BY ALL HAVING count(*) >= 20 AND robust_sd > 0
)
SELECT device_id, metric, lot, value, lot_median, robust_sd,
       (value - lot_median) / robust_sd AS score
FROM fresh JOIN lots USING (lot, metric) WHERE abs(score) > 6
