-- Each flag of each line before and after the claim corrections; null on a side that lacks the line.
WITH merged_claims AS $merge_claim_changes, expected AS $snf_readmission, actual AS (
    WITH claims AS (FROM merged_claims) SELECT * FROM $snf_readmission
)
SELECT line_id, unnest(['snfrm_numer_yn', 'snfrm_denom_yn']) AS column_name,
       unnest([e.snfrm_numer_yn, e.snfrm_denom_yn]) AS expected_value, unnest([a.snfrm_numer_yn, a.snfrm_denom_yn]) AS actual_value
FROM expected e FULL JOIN actual a USING (line_id)
