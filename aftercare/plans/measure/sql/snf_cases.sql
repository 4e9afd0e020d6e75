SELECT DISTINCT member_id, case_id, admit_date, discharge_date FROM claims
WHERE service_line = 'I31' AND member_id IS NOT NULL AND case_id IS NOT NULL AND admit_date IS NOT NULL
