SELECT line_id, member_id, admit_date, discharge_date FROM $inpatient_stays WHERE stay_type = 'IP_Acute' AND snf_transfer_yn = 'Y'
