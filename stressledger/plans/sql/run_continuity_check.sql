WITH runs AS (FROM {{shared/timed_runs}})
FROM (
    SELECT r.device_id, r.run_no,
           unnest([CASE WHEN r.run_date < p.run_date THEN 'date_backwards' END,
                   CASE WHEN r.model IS DISTINCT FROM p.model THEN 'model_change' END,
                   CASE WHEN r.init_seq || ':' || r.init_file <> p.after_seq || ':' || p.after_file
                        THEN 'pointer_break' END,
                   CASE WHEN r.starts >= p.starts AND r.starts < p.ends THEN 'overlap' END])
                       AS kind,
           r.src_file, p.src_file AS previous_file
    FROM runs r JOIN runs p ON r.device_id = p.device_id AND r.run_no = p.run_no + 1
)
WHERE kind IS NOT NULL
