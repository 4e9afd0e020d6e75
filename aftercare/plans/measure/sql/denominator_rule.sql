WITH verdicts AS (
    SELECT line_id, readmit_planned_eligible_yn, readmit_planned_yn,
           s.readmit_potential_yn IS DISTINCT FROM 'Y' AS fails_no_potential,
           s.ip_denom_exclusion_yn = 'Y' AS fails_excluded_diagnosis,
           count_snf_in_risk_window > 1 AS fails_several_snf,
           count_rehab_in_risk_window > 0 AS fails_rehab,
           coalesce(snf_exclusion > 0, false) AS fails_adverse_discharge,
           snf_exclusion IS NULL AS fails_no_snf_stay,
           e.enrollment_count IS NULL AS fails_enrollment,
           s.case_id IS NULL OR s.admit_date IS NULL AS fails_missing_key
    FROM $post_acute_counts p JOIN $inpatient_stays s USING (line_id) LEFT JOIN $enrollment_eligibility e USING (line_id)
)
SELECT *,
       CASE WHEN fails_no_potential OR fails_excluded_diagnosis OR fails_several_snf OR fails_rehab
              OR fails_adverse_discharge OR fails_no_snf_stay OR fails_enrollment OR fails_missing_key
            THEN 'N' ELSE 'Y' END AS snfrm_denom_yn
FROM verdicts
