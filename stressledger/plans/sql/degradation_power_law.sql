WITH fits AS (
    SELECT device_id, count(*) AS n_points,
           regr_intercept(ln(ratio - 1), ln(cum_dc_min)) AS intercept,
           if(count(DISTINCT ratio) = 1, 0, regr_slope(ln(ratio - 1), ln(cum_dc_min))) AS exponent
    FROM {{drift_from_baseline}} WHERE metric = 'Ron+' AND ratio > 1 AND cum_dc_min > 0
    GROUP BY device_id HAVING count(*) >= 3 AND max(cum_dc_min) > 1.05 * min(cum_dc_min)
)
SELECT *, CASE WHEN exponent > 0.05
       THEN exp((ln(0.2) - intercept) / exponent) END AS minutes_to_limit FROM fits
