SELECT line_id, member_id, case_id, discharge_status, admit_date, discharge_date, snf_transfer_yn,
       planned_eligible_yn, planned_yn, readmit_potential_yn, readmit_yn, readmit_case_id, admits,
       principal_dx, facility_id,
       CASE WHEN principal_dx IN (SELECT code FROM codes) THEN 'Y' ELSE 'N' END AS ip_denom_exclusion_yn,
       stay_type
FROM $candidate_lines
QUALIFY row_number() OVER (PARTITION BY member_id, admit_date, discharge_date ORDER BY admits DESC NULLS LAST, line_id) = 1
