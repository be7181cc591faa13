WITH spans AS (
    SELECT rack, starts, ends, count(*) AS n FROM {{shared/timed_runs}}
    WHERE rack IS NOT NULL AND ends > starts AND ends < epoch(TIMESTAMP '10000-01-01') GROUP BY ALL
), loaded AS (
    SELECT *, NOT EXISTS (FROM spans o
        WHERE o.rack = s.rack AND o.starts < s.starts AND o.ends >= s.starts) AS opens,
           (SELECT sum(n) FROM spans o
               WHERE o.rack = s.rack AND o.starts <= s.starts AND o.ends > s.starts) AS under_way
    FROM spans s
), periods AS (
    SELECT *, max(starts) FILTER (opens) OVER (PARTITION BY rack ORDER BY starts) AS opened
    FROM loaded
)
SELECT rack, make_timestamp(opened::BIGINT * 1000000) AS period_start,
       make_timestamp(max(ends)::BIGINT * 1000000) AS period_end,
       sum(n)::BIGINT AS n_runs, max(under_way)::BIGINT AS peak_runs
FROM periods GROUP BY rack, opened
