SELECT line_id, principal_dx,
       CASE WHEN principal_dx IN (SELECT code FROM codes) THEN 'Y' ELSE 'N' END AS ip_denom_exclusion_yn
FROM claims WHERE starts_with(service_line, 'I')
