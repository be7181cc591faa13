WITH exported_rows AS (
    SELECT * REPLACE (nullif(recipe, '') AS recipe, nullif(item, '') AS item) FROM reading_rows
)
SELECT device_id, run_no, nullif(model, '') AS model, nullif(lot, '') AS lot, serial, run_date,
       cum_pulse_h, cum_dc_min, result_file, seq, n_metrics,
       idss_600v, idss_600v_meas, igss_pos, igss_pos_meas, ron_pos, ron_neg
FROM (WITH reading_rows AS (FROM exported_rows) FROM {{summary_long}})
