SELECT src_file, row_no AS label_row, cell_text AS label, min(col_no) AS col_no
FROM (SELECT src_file, min(row_no) AS row_no FROM ticket_cells
      WHERE col_no = 1 AND cell_text = 'header' GROUP BY src_file)
JOIN ticket_cells USING (src_file, row_no)
WHERE cell_text IS NOT NULL GROUP BY src_file, row_no, cell_text
