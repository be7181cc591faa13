FROM ticket_rows ANTI JOIN {{shared/ticket_labels}} USING (src_file)
UNION ALL BY NAME FROM {{scan_ticket_sheets}}
