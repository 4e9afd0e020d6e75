WITH merged_claims AS $merge_claim_changes, old AS (
    SELECT *, date_trunc('month', index_discharge_date)::DATE AS discharge_month FROM $denominator_cases
), new AS (
    WITH claims AS (FROM merged_claims)
    SELECT *, date_trunc('month', index_discharge_date)::DATE AS discharge_month FROM $denominator_cases
)
SELECT discharge_month, count(old.case_id) AS cases_before, count(new.case_id) AS cases_after,
       count(*) FILTER (old.case_id IS NULL) AS added, count(*) FILTER (new.case_id IS NULL) AS removed,
       count(*) FILTER (old.case_id = new.case_id AND (
           old.index_line_id <> new.index_line_id OR old.index_discharge_date <> new.index_discharge_date
           OR old.facility_id IS DISTINCT FROM new.facility_id OR old.snfrm_numer_yn <> new.snfrm_numer_yn)) AS changed,
       added + removed + changed > 0 AS rewritten
FROM old FULL JOIN new USING (discharge_month, member_id, case_id)
GROUP BY discharge_month
