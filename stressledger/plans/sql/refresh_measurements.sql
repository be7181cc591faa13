WITH merged_tickets AS (
    FROM {{shared/merged_ticket_rows}}
), merged_readings AS (
    SELECT * EXCLUDE (seq, value), seq::VARCHAR AS seq_label, value::VARCHAR AS value_text
    FROM {{merge_result_batch}}
), refreshed AS (
    WITH ticket_rows AS (FROM merged_tickets), reading_rows AS (FROM merged_readings)
    FROM {{device_measurements}}
)
SELECT device_id, run_no, metric,
       CASE WHEN o.seq IS NULL THEN 'inserted' WHEN n.seq IS NULL THEN 'deleted'
            WHEN (o.result_file, o.seq, o.value, o.cum_pulse_h IS NULL) IS DISTINCT FROM
                 (n.result_file, n.seq, n.value, n.cum_pulse_h IS NULL)
                 OR abs(o.cum_pulse_h - n.cum_pulse_h) > 1e-6 THEN 'updated' END AS change_kind,
       o.value AS old_value, n.value AS new_value, o.cum_pulse_h AS old_hours,
           n.cum_pulse_h AS new_hours
FROM {{device_measurements}} o FULL JOIN refreshed n USING (device_id, run_no, metric)
WHERE change_kind IS NOT NULL
