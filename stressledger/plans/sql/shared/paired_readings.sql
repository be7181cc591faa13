FROM {{clean_readings}} JOIN item_map USING (recipe, step_no, item) WHERE metric IS NOT NULL
