-- 0.2533... is the 60% quantile of the standard normal distribution.
SELECT model, lot, count(*) AS n_devices, count(*) FILTER (failed) AS n_failed,
       sum(hours) AS device_hours, 1e9 * n_failed / device_hours AS fit,
       1e9 * (n_failed + 1) / device_hours
           * pow(1 - 1 / (9 * (n_failed + 1)) + 0.2533471031357997 / (3 * sqrt(n_failed + 1)), 3)
               AS fit_upper
FROM {{device_lifetimes}} GROUP BY model, lot
