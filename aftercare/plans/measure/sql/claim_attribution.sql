SELECT line_id, member_id, case_id, service_line,
       coalesce(snfrm_numer_yn, 'N') AS snfrm_numer_yn, coalesce(snfrm_denom_yn, 'N') AS snfrm_denom_yn
FROM claims LEFT JOIN $snf_case_flags f USING (member_id, case_id)
