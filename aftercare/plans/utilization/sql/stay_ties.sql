-- Every pair of stays that a shared case, a pointer or a transfer ties together.
WITH stays AS $inpatient_stays
SELECT a.line_id AS a, b.line_id AS b
FROM stays a JOIN stays b USING (member_id)
WHERE a.line_id = b.line_id OR a.case_id = b.case_id OR (a.readmit_yn = 'Y' AND a.readmit_case_id = b.case_id)
   OR (a.stay_type = 'IP_Acute' AND a.snf_transfer_yn = 'Y' AND b.stay_type = 'SNF' AND b.admit_date - a.discharge_date IN (0, 1))
