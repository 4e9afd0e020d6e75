WITH stays AS $inpatient_stays
SELECT s.line_id, t.line_id AS readmit_line_id, s.member_id, s.case_id, s.admit_date, s.discharge_date,
       t.planned_eligible_yn AS readmit_planned_eligible_yn, t.planned_yn AS readmit_planned_yn,
       s.discharge_date AS risk_window_start, s.discharge_date + 30 AS risk_window_end
FROM stays s
LEFT JOIN stays t ON t.member_id = s.member_id AND t.case_id = s.readmit_case_id
WHERE s.stay_type = 'IP_Acute' AND s.snf_transfer_yn = 'Y'
