WITH claims AS (
    SELECT result_file, count(*) AS n_pointers, min(src_file) AS first_ticket
    FROM {{device_timeline}} WHERE result_file IS NOT NULL GROUP BY result_file
), unpaired AS (
    SELECT *, translate(replace(translate(result_file, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                          'abcdefghijklmnopqrstuvwxyz'), 'xls', ''), '. ', '')
                                              AS stem
    FROM claims FULL JOIN (SELECT DISTINCT result_file, true AS loaded FROM {{clean_readings}})
        USING (result_file)
    WHERE loaded IS NULL OR n_pointers IS NULL
), pairs AS (
    -- levenshtein counts bytes, so each pair's characters are renamed to one byte each.
    SELECT m.result_file, c.result_file AS suggestion, m.stem AS a, c.stem AS b,
           array_to_string(list_distinct(string_split(m.stem || c.stem, '')), '') AS alphabet,
           (SELECT string_agg(chr(code::INTEGER), '') FROM range(1, 128) AS codes(code)) AS bytes
    FROM unpaired m JOIN unpaired c ON m.loaded IS NULL AND c.loaded
        AND abs(length(m.stem) - length(c.stem)) <= 2
), best AS (
    SELECT result_file, suggestion,
           levenshtein(translate(a, alphabet, bytes), translate(b, alphabet, bytes))::INTEGER
               AS distance
    FROM pairs WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY result_file ORDER BY distance, suggestion) = 1
)
SELECT result_file, n_pointers, first_ticket, suggestion, distance
FROM unpaired LEFT JOIN best USING (result_file) WHERE loaded IS NULL
