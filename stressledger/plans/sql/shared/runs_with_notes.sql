WITH kept AS (
    SELECT *, pulse_us * freq_khz * 0.001 AS duty, timer_h * duty * 60 AS dc_min
    FROM {{shared/cleaned_tickets}} WHERE device_id IS NOT NULL AND run_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, device_id, loaded_at ORDER BY src_file,
        src_row) = 1
)
SELECT *, (row_number() OVER so_far)::INTEGER AS run_no,
       CASE WHEN timer_h IS NOT NULL THEN sum(timer_h) OVER so_far END AS cum_pulse_h,
       CASE WHEN dc_min IS NOT NULL THEN sum(dc_min) OVER so_far END AS cum_dc_min
FROM kept JOIN {{device_register}} USING (lot, serial, device_id)
WINDOW so_far AS (PARTITION BY device_id ORDER BY src_file, src_row)
