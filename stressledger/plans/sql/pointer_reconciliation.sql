WITH timeline AS (FROM {{device_timeline}}), readings AS (FROM {{clean_readings}}),
    mapped AS (FROM {{map_readings}})
SELECT device_id, run_no, result_file, seq,
       CASE WHEN result_file IS NULL OR seq IS NULL THEN 'no_pointer'
            WHEN result_file NOT IN (SELECT result_file FROM reading_rows) THEN 'missing_file'
            WHEN result_file IN (SELECT result_file FROM {{shared/chosen_reading_rows}}
                WHERE quarantined) THEN 'quarantined'
            WHEN NOT EXISTS (FROM readings r WHERE r.result_file = t.result_file AND r.seq = t.seq)
                THEN 'missing_seq'
            WHEN result_file IN (SELECT result_file FROM {{find_duplicate_readings}})
                THEN 'duplicate_reading'
            WHEN NOT EXISTS (FROM mapped r WHERE r.result_file = t.result_file AND r.seq = t.seq)
                THEN 'unmapped'
            ELSE 'measured' END AS status,
       nullif((SELECT count(DISTINCT device_id) FROM timeline o
               WHERE o.result_file = t.result_file AND o.seq = t.seq), 0) AS n_devices,
       EXISTS (FROM readings r WHERE r.result_file = t.result_file AND r.seq = t.seq
                                 AND r.recipe <> t.ticket_recipe) AS recipe_differs
FROM timeline t
