WITH scoped AS (
    SELECT s.member_id, s.discharge_date,
           s.readmit_yn = 'Y' AND readmit_planned_eligible_yn = 'Y' AND readmit_planned_yn = 'N' AS readmitted
    FROM $index_stays i JOIN $inpatient_stays s USING (line_id)
    JOIN $admission_counts a USING (line_id) JOIN $enrollment_eligibility e USING (line_id)
    WHERE s.readmit_potential_yn = 'Y' AND s.ip_denom_exclusion_yn = 'N' AND s.case_id IS NOT NULL AND s.admit_date IS NOT NULL
      AND snf_in_window <= 1 AND rehab_in_window = 0 AND adverse_in_window = 0 AND snf_ever > 0
), scoped_cases AS (
    SELECT c.member_id, c.case_id, 'Y' AS scoped_denom_yn, bool_or(readmitted) AS readmitted
    FROM claims c JOIN scoped s ON s.member_id = c.member_id AND c.admit_date BETWEEN s.discharge_date AND s.discharge_date + 1
    WHERE c.service_line = 'I31' GROUP BY ALL
)
SELECT member_id, case_id, snfrm_numer_yn, snfrm_denom_yn,
       CASE WHEN readmitted THEN 'Y' ELSE 'N' END AS scoped_numer_yn, coalesce(scoped_denom_yn, 'N') AS scoped_denom_yn
FROM $snf_case_flags f LEFT JOIN scoped_cases USING (member_id, case_id)
