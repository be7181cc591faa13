WITH steps AS (
    SELECT model, hours, (sum(count(*)) OVER (PARTITION BY model ORDER BY hours DESC))::BIGINT
           AS n_at_risk,
           count(*) FILTER (failed) AS n_failed, count(*) FILTER (NOT failed) AS n_censored
    FROM {{device_lifetimes}} GROUP BY model, hours
)
SELECT *, product(1 - n_failed / n_at_risk) OVER (PARTITION BY model ORDER BY hours) AS survival
FROM steps
