WITH metrics AS (
    SELECT DISTINCT metric FROM {{map_readings}}
), block AS (
    SELECT NULL AS metric, place, name, place > 7 AS is_setting
    FROM unnest(['src_file', 'run_date', 'cum_pulse_h', 'cum_dc_min', 'ticket_recipe',
        'result_file', 'seq',
                 'loaded_at', 'pulse_us', 'freq_khz', 'duty', 'timer_h', 'work_order', 'rack',
                     'temp_c',
                 'current_a', 'remarks', 'dc_min']) WITH ORDINALITY AS own(name, place)
    UNION ALL SELECT metric, 1, metric || '_cond', false FROM metrics
    UNION ALL SELECT metric, 2, metric, false FROM metrics
    UNION ALL SELECT metric, 3, metric || '_MEAS', false FROM metrics
    WHERE regexp_matches(metric, 'I[DG]SS')
), runs AS (
    SELECT DISTINCT run_no FROM {{device_timeline}}
), listed AS (
    SELECT NULL AS run_no, NULL AS metric, place, name
    FROM unnest(['model', 'lot', 'serial', 'device_id', 'group_id', 'wafer_id', 'wafer_no',
        'level_no',
                 'chip_no']) WITH ORDINALITY AS own(name, place)
    UNION ALL
    SELECT run_no, metric, place, run_no || '_' || name FROM runs
    JOIN block ON run_no > 0 OR NOT is_setting
)
SELECT (row_number() OVER (ORDER BY run_no NULLS FIRST, metric NULLS FIRST, place) - 1)::INTEGER
       AS column_index,
       name AS column_name, run_no, metric
FROM listed
