-- Inpatient lines of members who are 65 or older at discharge.
SELECT claims.*,
       CASE WHEN service_line = 'I31' THEN 'SNF'
            WHEN service_line IN ('I11b', 'I11c') THEN 'IP_Rehab'
            ELSE 'IP_Acute' END AS stay_type
FROM claims JOIN $birth_dates births USING (member_id)
WHERE starts_with(service_line, 'I') AND discharge_date - dob >= 23742
