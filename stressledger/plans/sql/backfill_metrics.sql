WITH edited AS (FROM {{upsert_item_map}})
SELECT device_id, run_no, metric,
       CASE WHEN o.seq IS NULL THEN 'inserted' WHEN n.seq IS NULL THEN 'deleted'
            WHEN o.value IS DISTINCT FROM n.value THEN 'updated' END AS change_kind,
       o.value AS old_value, n.value AS new_value
FROM {{device_measurements}} o
FULL JOIN (WITH item_map AS (FROM edited) FROM {{device_measurements}}) n
    USING (device_id, run_no, metric)
WHERE change_kind IS NOT NULL
