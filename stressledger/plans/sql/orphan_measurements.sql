WITH timeline AS (FROM {{device_timeline}})
SELECT result_file, seq, count(*) AS n_readings, count(value) AS n_values,
       coalesce(result_file IN (SELECT result_file FROM timeline), false) AS file_named
FROM {{clean_readings}} ANTI JOIN timeline USING (result_file, seq) GROUP BY result_file, seq
