SELECT DISTINCT member_id, stay_type, admit_date FROM $inpatient_stays WHERE stay_type IN ('SNF', 'IP_Rehab')
