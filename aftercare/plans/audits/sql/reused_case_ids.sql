WITH kept AS $inpatient_stays
SELECT member_id, case_id, count(*) AS stays, count(DISTINCT stay_type) AS stay_types,
       min(admit_date) AS first_admit, max(discharge_date) AS last_discharge,
       (SELECT count(*) FROM kept i WHERE i.member_id = s.member_id AND i.readmit_case_id = s.case_id
           AND i.stay_type = 'IP_Acute' AND i.snf_transfer_yn = 'Y') AS pointing_stays
FROM kept s WHERE case_id IS NOT NULL GROUP BY member_id, case_id HAVING count(*) > 1
