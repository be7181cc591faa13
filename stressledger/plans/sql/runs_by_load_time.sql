WITH parsed AS (
    SELECT *, CASE WHEN loaded_at LIKE '0000%' THEN NULL
                   WHEN regexp_full_match(loaded_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                   THEN try_strptime(loaded_at, '%Y-%m-%d %H:%M:%S')
                   WHEN regexp_full_match(loaded_at, '\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d\d')
                   THEN try_strptime(loaded_at, '%Y/%-m/%-d %-H:%M') END AS typed_time
    FROM {{build_runs}}
)
SELECT device_id, run_no, coalesce(typed_time, run_date::TIMESTAMP) AS load_time,
       typed_time IS NOT NULL AS time_known, (row_number() OVER so_far)::INTEGER AS clock_run_no,
       CASE WHEN timer_h IS NOT NULL THEN sum(timer_h) OVER so_far END AS cum_pulse_h,
       CASE WHEN dc_min IS NOT NULL THEN sum(dc_min) OVER so_far END AS cum_dc_min
FROM parsed
WINDOW so_far AS (PARTITION BY device_id ORDER BY coalesce(typed_time, run_date::TIMESTAMP), run_no)
