SELECT line_id, member_id, admit_date, discharge_date, service_line FROM claims WHERE starts_with(service_line, 'I')
