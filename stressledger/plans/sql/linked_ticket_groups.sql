WITH RECURSIVE uses AS (
    SELECT DISTINCT src_file, device_id, run_date FROM {{shared/cleaned_tickets}}
    WHERE device_id IS NOT NULL AND run_date IS NOT NULL
), links AS (
    SELECT DISTINCT a.src_file, b.src_file AS neighbour FROM uses a JOIN uses b USING (device_id)
), reached(origin, src_file) AS (
    SELECT src_file, src_file FROM links
    UNION SELECT origin, neighbour FROM reached JOIN links USING (src_file) WHERE origin < neighbour
), placed AS (
    SELECT src_file, min(origin) AS experiment FROM reached GROUP BY src_file
)
FROM placed JOIN (
    SELECT experiment, count(DISTINCT src_file) AS n_tickets,
           count(DISTINCT device_id) AS n_devices,
           min(run_date) AS first_date, max(run_date) AS last_date
    FROM placed JOIN uses USING (src_file) GROUP BY experiment
) USING (experiment)
