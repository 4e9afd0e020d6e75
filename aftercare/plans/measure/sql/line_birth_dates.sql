SELECT line_id, member_id, admit_date, discharge_date, dob FROM $inpatient_lines l LEFT JOIN $birth_dates b USING (member_id)
