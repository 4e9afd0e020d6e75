SELECT * FROM $merge_claim_changes
