SELECT line_id, readmit_planned_eligible_yn, readmit_planned_yn,
       sum(snf_in_window * greatest(rehab_ever, 1))::BIGINT AS count_snf_in_risk_window,
       sum(rehab_in_window * greatest(snf_ever, 1))::BIGINT AS count_rehab_in_risk_window,
       sum(CASE WHEN snf_ever > 0 THEN adverse_ever * greatest(rehab_ever, 1) END)::BIGINT AS snf_exclusion
FROM $index_stays i JOIN $admission_counts a USING (line_id)
GROUP BY ALL
