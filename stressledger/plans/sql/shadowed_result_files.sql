WITH files AS (
    SELECT result_file, src_file, count(*) AS n_readings, max(saved_at) AS saved_at,
           list((src_row, src_col, recipe, seq_label, step_no, item, value_text) ORDER BY src_row,
               src_col) AS content
    FROM reading_rows GROUP BY result_file, src_file
), kept AS (
    FROM files QUALIFY src_file = min(src_file) OVER (PARTITION BY result_file)
)
SELECT result_file, files.src_file, kept.src_file AS kept_file, files.n_readings,
       files.content IS NOT DISTINCT FROM kept.content AS same_content,
           files.saved_at > kept.saved_at AS newer
FROM files JOIN kept USING (result_file) WHERE files.src_file <> kept.src_file
