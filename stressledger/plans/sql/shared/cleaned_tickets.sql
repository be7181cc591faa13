SELECT DISTINCT * REPLACE (
           CASE WHEN isfinite(pulse_us) THEN pulse_us END AS pulse_us,
           CASE WHEN isfinite(freq_khz) THEN freq_khz END AS freq_khz,
           CASE WHEN isfinite(timer_h) THEN timer_h END AS timer_h,
           CASE WHEN contains(init_file[2:], 'XLS') THEN init_file
               ELSE init_file || '.XLS' END AS init_file,
           CASE WHEN contains(after_file[2:], 'XLS') THEN after_file
               ELSE after_file || '.XLS' END AS after_file
       ),
       lot || '_' || serial AS device_id,
       CASE WHEN regexp_matches(string_split(src_file, '/')[-2], '^[0-9]{8}')
                 AND string_split(src_file, '/')[-2][:4] <> '0000'
            THEN try_strptime(string_split(src_file, '/')[-2][:8], '%Y%m%d')::DATE END AS run_date
FROM ticket_rows
