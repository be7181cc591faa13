WITH runs AS (FROM {{build_runs}})
SELECT t.src_file, t.src_row,
       CASE WHEN t.device_id IS NULL THEN 'missing_key' WHEN t.run_date IS NULL THEN 'undated'
            ELSE 'copy' END AS reason,
       t.device_id, r.src_file AS kept_file, r.src_row AS kept_row,
       CASE WHEN r.src_file IS NOT NULL THEN
           (t.pulse_us, t.freq_khz, t.timer_h, t.after_file, t.after_seq) IS DISTINCT FROM
           (r.pulse_us, r.freq_khz, r.timer_h, r.after_file, r.after_seq) END AS differs
FROM (FROM {{shared/cleaned_tickets}} ANTI JOIN runs USING (src_file, src_row)) t
LEFT JOIN runs r
  ON t.device_id = r.device_id AND t.run_date = r.run_date
      AND t.loaded_at IS NOT DISTINCT FROM r.loaded_at
