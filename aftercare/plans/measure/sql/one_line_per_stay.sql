SELECT line_id, member_id, admit_date, discharge_date, admits, stay_type
FROM claims JOIN $line_stay_types t USING (line_id)
WHERE member_id IS NOT NULL AND discharge_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY member_id, admit_date, discharge_date ORDER BY admits DESC NULLS LAST, line_id) = 1
