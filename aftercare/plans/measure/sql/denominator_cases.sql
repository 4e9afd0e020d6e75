SELECT *, snfrm_numer_yn = 'Y' AS readmitted FROM $snf_case_flags WHERE snfrm_denom_yn = 'Y'
