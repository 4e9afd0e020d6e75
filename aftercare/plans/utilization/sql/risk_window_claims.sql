SELECT c.line_id, c.service_line, i.line_id AS index_line_id, (c.admit_date - i.discharge_date)::INT AS days_after
FROM claims c
JOIN $transferred_stays i ON i.member_id = c.member_id AND c.admit_date BETWEEN i.discharge_date AND i.discharge_date + 30
QUALIFY row_number() OVER (PARTITION BY c.line_id ORDER BY i.discharge_date DESC, i.line_id) = 1
