WITH merged AS (FROM {{shared/merged_ticket_rows}})
SELECT device_id, run_no, n.src_file, n.src_row, n.run_date, n.timer_h, n.cum_pulse_h, n.cum_dc_min,
       n.after_file, n.after_seq,
       CASE WHEN o.src_file IS NULL THEN 'inserted'
            WHEN (n.src_file, n.src_row, n.after_file, n.after_seq, n.cum_pulse_h IS NULL,
                n.cum_dc_min IS NULL)
                 IS DISTINCT FROM
                 (o.src_file, o.src_row, o.after_file, o.after_seq, o.cum_pulse_h IS NULL,
                     o.cum_dc_min IS NULL)
                 OR abs(n.cum_pulse_h - o.cum_pulse_h) > 1e-6
                     OR abs(n.cum_dc_min - o.cum_dc_min) > 1e-6
            THEN 'updated' ELSE 'unchanged' END AS change_kind
FROM (WITH ticket_rows AS (FROM merged) FROM {{build_runs}}) n
LEFT JOIN {{build_runs}} o USING (device_id, run_no)
