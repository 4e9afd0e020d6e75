SELECT member_id, case_id, snfrm_numer_yn, snfrm_denom_yn FROM $snf_case_flags
