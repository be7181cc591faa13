WITH named AS (
    SELECT *, string_split(src_file, '/')[-1] AS base_name,
           CASE WHEN regexp_matches(string_split(src_file, '/')[-2], '^[0-9]{8}')
                     AND string_split(src_file, '/')[-2][:4] <> '0000'
                THEN try_strptime(string_split(src_file, '/')[-2][:8], '%Y%m%d')::DATE END
                    AS run_date
    FROM share_files WHERE contains(src_file, '/')
), kinds AS (
    SELECT *, CASE WHEN contains(base_name, '作業伝票') AND base_name ILIKE '%.xlsx' THEN 'ticket'
                   WHEN base_name ILIKE '%.xls' THEN 'result' END AS kind
    FROM named
)
SELECT src_file, kind, base_name, size_bytes, saved_at, run_date,
       CASE WHEN kind = 'ticket' AND size_bytes <= 10000 THEN 'too_small'
            WHEN kind = 'ticket' AND run_date IS NULL THEN 'undated'
            WHEN kind = 'result' AND src_file > min(src_file) OVER (PARTITION BY base_name)
                THEN 'shadowed'
            ELSE 'read' END AS decision
FROM kinds WHERE kind IS NOT NULL
