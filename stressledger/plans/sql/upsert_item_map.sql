WITH latest AS (
    FROM item_map_edits WHERE recipe IS NOT NULL AND step_no IS NOT NULL AND item IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY recipe, step_no, item ORDER BY edited_at DESC,
        edit_id DESC) = 1
)
SELECT recipe, step_no, item, metric, edit_id FROM latest WHERE metric IS NOT NULL
UNION ALL SELECT recipe, step_no, item, metric, NULL FROM item_map
ANTI JOIN latest USING (recipe, step_no, item)
