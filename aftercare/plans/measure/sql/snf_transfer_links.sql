SELECT c.member_id, c.admit_date, c.case_id, count(DISTINCT i.line_id) AS index_stays, min(i.line_id) AS first_index_line_id
FROM $snf_cases c
JOIN $transferred_stays i ON i.member_id = c.member_id AND c.admit_date BETWEEN i.discharge_date AND i.discharge_date + 1
GROUP BY ALL
