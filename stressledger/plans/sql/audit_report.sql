WITH readings AS (FROM {{clean_readings}})
SELECT 'undated_ticket' AS kind, src_file AS subject FROM {{scan_file_catalog}}
WHERE decision = 'undated' AND NOT contains(src_file, 'テンプレート')
UNION SELECT 'missing_result_file', result_file FROM {{device_timeline}}
ANTI JOIN readings USING (result_file)
WHERE result_file IS NOT NULL
UNION SELECT 'unmapped_recipe', recipe FROM readings ANTI JOIN item_map USING (recipe)
WHERE recipe IS NOT NULL
UNION SELECT 'bad_sequence', result_file FROM {{shared/chosen_reading_rows}} WHERE quarantined
UNION SELECT 'duplicate_reading', result_file FROM {{find_duplicate_readings}}
UNION SELECT 'bad_serial', device_id FROM {{build_runs}} WHERE serial LIKE '%-%-%-%'
