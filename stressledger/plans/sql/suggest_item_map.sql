WITH steps AS (
    SELECT DISTINCT recipe, step_no, item, bias1, bias2,
           [translate(part, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            FOR part IN [item, bias1, bias2]] AS signature
    FROM {{clean_readings}}
), votes AS (
    SELECT signature, metric, count(DISTINCT recipe) AS n
    FROM steps JOIN item_map USING (recipe, step_no, item) WHERE metric IS NOT NULL GROUP BY ALL
), winners AS (
    SELECT *, n / sum(n) OVER (PARTITION BY signature) AS confidence
    FROM votes QUALIFY row_number() OVER (PARTITION BY signature ORDER BY n DESC, metric) = 1
)
SELECT recipe, step_no, item, bias1, bias2, metric AS suggested_metric, coalesce(n, 0) AS n_votes,
       confidence
FROM (FROM steps ANTI JOIN item_map USING (recipe) WHERE recipe IS NOT NULL) s
LEFT JOIN winners w ON s.signature IS NOT DISTINCT FROM w.signature
