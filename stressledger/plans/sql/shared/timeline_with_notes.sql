WITH runs AS (FROM {{shared/runs_with_notes}})
SELECT *, row_number() OVER (ORDER BY src_file, src_row, run_no) - 1 AS row_index
FROM (
    SELECT *, after_recipe AS ticket_recipe, after_file AS result_file, after_seq AS seq FROM runs
    UNION ALL
    SELECT * REPLACE (0 AS run_no, 0 AS cum_pulse_h, 0 AS cum_dc_min,
                      NULL AS loaded_at, NULL AS timer_h, NULL AS duty, NULL AS dc_min),
           init_recipe, init_file, init_seq
    FROM runs WHERE runs.run_no = 1
)
