SELECT src_file, row_no, max(cell_text) FILTER (col_no = 1) AS label,
       coalesce(label IN ('ITEM NAME:', 'MIN LIMIT:', 'MAX LIMIT:',
                          'BIAS 1:', 'BIAS 2:', 'BIAS 3:', 'BIAS 4:'), false) AS is_attribute,
       NOT is_attribute AND label IS DISTINCT FROM 'S/NO' AS is_device
FROM result_cells WHERE row_no > 8 GROUP BY src_file, row_no
