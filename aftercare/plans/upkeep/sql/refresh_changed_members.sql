WITH merged_claims AS $merge_claim_changes, merged_coverage AS $merge_coverage_changes
SELECT * FROM (WITH claims AS (FROM merged_claims), coverage AS (FROM merged_coverage) SELECT * FROM $snf_readmission)
