WITH acute AS (SELECT * FROM $inpatient_stays WHERE stay_type = 'IP_Acute')
SELECT s.line_id, n.line_id AS next_line_id, n.case_id AS next_case_id, (n.admit_date - s.discharge_date)::INT AS gap_days,
       (s.readmit_yn IS NOT DISTINCT FROM 'Y') = (n.line_id IS NOT NULL) AS flag_agrees
FROM acute s
LEFT JOIN acute n ON n.member_id = s.member_id AND n.line_id <> s.line_id
 AND n.admit_date BETWEEN s.discharge_date AND s.discharge_date + 30
QUALIFY row_number() OVER (PARTITION BY s.line_id ORDER BY n.admit_date, n.line_id) = 1
