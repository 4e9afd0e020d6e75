SELECT line_id, readmit_planned_eligible_yn, readmit_planned_yn, member_id, case_id, admit_date, discharge_date,
       CASE WHEN snfrm_denom_yn = 'Y' AND readmit_yn = 'Y' AND readmit_planned_eligible_yn = 'Y' AND readmit_planned_yn = 'N'
            THEN 'Y' ELSE 'N' END AS snfrm_numer_yn,
       snfrm_denom_yn
FROM $denominator_rule d JOIN $inpatient_stays s USING (line_id)
