WITH measured AS (
    FROM {{map_readings}} WHERE value IS NOT NULL
), pairs AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, a.value AS x, b.value AS y
    FROM measured a JOIN measured b USING (result_file, seq) WHERE a.metric < b.metric
), ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM pairs
    WINDOW by_x AS (PARTITION BY metric_a, metric_b ORDER BY x),
        by_y AS (PARTITION BY metric_a, metric_b ORDER BY y)
)
SELECT metric_a, metric_b, count(*) AS n_pairs,
       CASE WHEN least(count(DISTINCT x), count(DISTINCT y)) > 1 THEN corr(x, y) END AS pearson,
       CASE WHEN least(count(DISTINCT x), count(DISTINCT y)) > 1
           THEN corr(rank_x, rank_y) END AS spearman
FROM ranked GROUP BY metric_a, metric_b
