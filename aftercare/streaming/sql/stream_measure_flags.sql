SELECT * FROM $snf_case_flags
