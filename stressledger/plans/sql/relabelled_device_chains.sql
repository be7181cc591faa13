WITH RECURSIVE devices AS (
    SELECT device_id, first(seq || ':' || result_file ORDER BY run_no) AS starts,
           last(seq || ':' || result_file ORDER BY run_no) AS ends,
           min(run_date) AS first_date, max(run_date) AS last_date,
               coalesce(sum(timer_h), 0) AS own_hours
    FROM {{device_timeline}} GROUP BY device_id
), links AS (
    SELECT b.device_id, a.device_id AS previous_device, b.own_hours
    FROM (FROM devices QUALIFY count(*) OVER (PARTITION BY ends) = 1) a
    JOIN (FROM devices QUALIFY count(*) OVER (PARTITION BY starts) = 1) b
      ON a.ends = b.starts AND a.last_date < b.first_date
), chains(device_id, previous_device, origin_device, n_links, own_hours, total_hours) AS (
    SELECT device_id, NULL::VARCHAR, device_id, 0, own_hours, own_hours FROM devices
    ANTI JOIN links USING (device_id)
    UNION ALL
    SELECT l.device_id, l.previous_device, origin_device, n_links + 1, l.own_hours,
           total_hours + l.own_hours
    FROM chains c JOIN links l ON l.previous_device = c.device_id
)
FROM chains
