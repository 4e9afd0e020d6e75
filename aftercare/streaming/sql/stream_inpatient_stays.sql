SELECT s.line_id, s.member_id, s.case_id, s.admit_date, s.discharge_date, s.stay_type, s.ip_denom_exclusion_yn,
       count(*) AS candidate_lines
FROM $inpatient_stays s JOIN $candidate_lines c
  ON c.member_id = s.member_id AND c.admit_date IS NOT DISTINCT FROM s.admit_date AND c.discharge_date = s.discharge_date
GROUP BY ALL
