WITH places AS (
    SELECT src_file, src_row, row_number() OVER (ORDER BY src_file, src_row) - 1 AS row_index
    FROM {{shared/cleaned_tickets}} WHERE device_id IS NOT NULL AND run_date IS NOT NULL
)
SELECT row_index, src_file, run_date, device_id, '''' || serial AS serial, run_no, duty,
       cum_pulse_h, cum_dc_min, after_file, nullif(remarks, '') AS remarks
FROM {{shared/runs_with_notes}} JOIN places USING (src_file, src_row)
