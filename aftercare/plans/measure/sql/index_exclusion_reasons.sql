SELECT line_id, member_id,
       list_filter([
           CASE WHEN bool_or(fails_no_potential) THEN 'no_potential' END,
           CASE WHEN bool_or(fails_excluded_diagnosis) THEN 'excluded_diagnosis' END,
           CASE WHEN bool_and(fails_several_snf) THEN 'several_snf' END,
           CASE WHEN bool_or(fails_rehab) THEN 'rehab' END,
           CASE WHEN bool_or(fails_adverse_discharge) THEN 'adverse_discharge' END,
           CASE WHEN bool_or(fails_no_snf_stay) THEN 'no_snf_stay' END,
           CASE WHEN bool_or(fails_enrollment) THEN 'enrollment' END,
           CASE WHEN bool_or(fails_missing_key) THEN 'missing_key' END
       ], lambda reason: reason IS NOT NULL) AS reasons
FROM $denominator_rule d JOIN claims USING (line_id)
GROUP BY line_id, member_id
HAVING max(snfrm_denom_yn) = 'N'
