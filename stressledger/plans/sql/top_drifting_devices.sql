WITH latest AS (
    FROM {{drift_from_baseline}} WHERE ratio IS NOT NULL
    QUALIFY run_no = max(run_no) OVER (PARTITION BY device_id, metric)
)
SELECT model, metric,
       (row_number() OVER (PARTITION BY model, metric
                           ORDER BY round(abs(ratio - 1), 9) DESC, device_id))::INTEGER
                               AS drift_rank,
       device_id, run_no, cum_pulse_h, ratio
FROM latest QUALIFY drift_rank <= 10
