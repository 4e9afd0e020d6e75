SELECT line_id, snfrm_numer_yn, snfrm_denom_yn FROM $claim_attribution
