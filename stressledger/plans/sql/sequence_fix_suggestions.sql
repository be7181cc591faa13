WITH timeline AS (
    FROM {{device_timeline}}
), measured AS (
    SELECT DISTINCT result_file, seq FROM {{clean_readings}} WHERE seq IS NOT NULL
), astray AS (
    FROM timeline ANTI JOIN measured USING (result_file, seq)
    QUALIFY count(*) OVER (PARTITION BY result_file) = 1
), unclaimed AS (
    FROM measured ANTI JOIN timeline USING (result_file, seq)
    QUALIFY count(*) OVER (PARTITION BY result_file) = 1
)
SELECT result_file, device_id, run_no, src_file, src_row, astray.seq, unclaimed.seq AS suggested_seq
FROM astray JOIN unclaimed USING (result_file)
