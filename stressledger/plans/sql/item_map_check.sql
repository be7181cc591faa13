WITH mappings AS (
    SELECT recipe, step_no, item, metric, count(*) AS n_copies
    FROM item_map WHERE step_no IS NOT NULL AND metric IS NOT NULL GROUP BY ALL
), used AS (
    SELECT recipe, step_no, item, count(*) AS n FROM {{clean_readings}} GROUP BY ALL
)
SELECT *, n_copies = 1 AND n_steps = 1 AND NOT case_clash AS valid
FROM (
    SELECT mappings.*, count(*) OVER (PARTITION BY recipe, metric) AS n_steps,
           count(DISTINCT metric) OVER (PARTITION BY translate(
               metric, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) > 1
                   AS case_clash,
           coalesce(n, 0) AS n_readings
    FROM mappings LEFT JOIN used USING (recipe, step_no, item)
)
