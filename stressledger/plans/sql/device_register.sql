WITH split AS (
    SELECT DISTINCT lot, serial,
           string_split(translate(serial, '０１２３４５６７８９', '0123456789'), '-') AS segments
    FROM ticket_rows WHERE lot IS NOT NULL AND serial IS NOT NULL
), digits AS (
    SELECT *, nullif(regexp_extract(segments[1], '[0-9]+'), '') AS a,
           nullif(regexp_extract(segments[2], '[0-9]+'), '') AS b,
           nullif(regexp_extract(segments[3], '[0-9]+'), '') AS c
    FROM split
), aligned AS (
    SELECT *, CASE WHEN len(segments) > 3 THEN NULL WHEN c IS NOT NULL THEN [a, b, c]
                   WHEN b IS NOT NULL THEN [a, NULL, b] ELSE [NULL, NULL, a] END AS parts
    FROM digits
)
SELECT lot, serial, lot || '_' || serial AS device_id,
       regexp_replace(lot || '_' || serial, '-[^-]*$', '') AS group_id,
       lot || '_' || parts[1] AS wafer_id, try_cast(parts[1] AS INTEGER) AS wafer_no,
       try_cast(parts[2] AS INTEGER) AS level_no, try_cast(parts[3] AS INTEGER) AS chip_no,
       len(segments) > 3 AS bad_serial
FROM aligned
