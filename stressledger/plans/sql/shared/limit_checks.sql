-- Adds `is_judged` and `is_failed` to the common table `readings`.
WITH limits AS (FROM {{shared/limit_values}})
SELECT r.*, size IS NOT NULL AND coalesce(low.bound, high.bound) IS NOT NULL AS is_judged,
       coalesce(size < low.bound - 1e-9 * abs(low.bound)
           OR size > high.bound + 1e-9 * abs(high.bound),
                false) AS is_failed
FROM (SELECT *, CASE WHEN item IN ('IGSS', 'IDSS') THEN abs(value) ELSE value END AS size
    FROM readings) r
LEFT JOIN limits low ON low.text = min_limit LEFT JOIN limits high ON high.text = max_limit
