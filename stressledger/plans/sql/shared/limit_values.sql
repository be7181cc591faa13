-- The `bound` that each limit `text` of the common table `readings` sets.
WITH texts AS (
    SELECT DISTINCT unnest([min_limit, max_limit]) AS text FROM readings
), parsed AS (
    SELECT text, regexp_extract(
        replace(text, ' ', ''),
        '^([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)([pnumk]?)[AVR]?$',
        ['number', 'prefix']) AS part
    FROM texts
)
SELECT text, try_cast(part.number AS DOUBLE) * CASE part.prefix
           WHEN 'p' THEN 1e-12 WHEN 'n' THEN 1e-9 WHEN 'u' THEN 1e-6 WHEN 'm' THEN 1e-3
           WHEN 'k' THEN 1e3 ELSE 1 END AS bound
FROM parsed WHERE isfinite(bound)
