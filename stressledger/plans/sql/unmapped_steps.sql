WITH active AS (
    FROM item_map WHERE step_no IS NOT NULL AND metric IS NOT NULL
), steps AS (
    SELECT recipe, step_no, item, count(DISTINCT result_file) AS n_files, count(*) AS n_readings
    FROM {{clean_readings}} ANTI JOIN active USING (recipe, step_no, item) GROUP BY ALL
)
SELECT recipe, step_no, item,
       CASE WHEN NOT EXISTS (FROM item_map m WHERE m.recipe = s.recipe) THEN 'new_recipe'
            WHEN NOT EXISTS (FROM active m WHERE m.recipe = s.recipe) THEN 'silenced'
            WHEN EXISTS (FROM active m WHERE m.recipe = s.recipe AND m.step_no = s.step_no)
                THEN 'item_differs'
            ELSE 'not_selected' END AS reason,
       n_files, n_readings
FROM steps s
