WITH stays AS $inpatient_stays
SELECT c.member_id, c.case_id, c.facility_id, index_line_id, t.line_id AS readmit_line_id, t.admit_date AS readmit_date,
       t.principal_dx AS readmit_dx, (t.admit_date - index_discharge_date)::INT AS days_to_readmission,
       t.facility_id = i.facility_id AS same_hospital
FROM $snf_case_flags c JOIN stays i ON i.line_id = index_line_id
JOIN stays t ON t.member_id = i.member_id AND t.case_id = i.readmit_case_id
WHERE snfrm_numer_yn = 'Y' AND t.planned_eligible_yn = 'Y' AND t.planned_yn = 'N'
QUALIFY row_number() OVER (PARTITION BY c.member_id, c.case_id ORDER BY t.admit_date NULLS LAST, t.line_id) = 1
