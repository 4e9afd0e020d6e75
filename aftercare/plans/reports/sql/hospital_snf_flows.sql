SELECT claims.facility_id AS hospital_id, c.facility_id AS snf_id, count(*) AS transfers,
       count(*) FILTER (snfrm_denom_yn = 'Y') AS denominator, count(*) FILTER (snfrm_numer_yn = 'Y') AS numerator,
       numerator / nullif(denominator, 0) AS rate,
       count(*) / sum(count(*)) OVER (PARTITION BY claims.facility_id) AS hospital_share
FROM $snf_case_flags c JOIN claims ON line_id = index_line_id
WHERE claims.facility_id IS NOT NULL AND c.facility_id IS NOT NULL
GROUP BY claims.facility_id, c.facility_id
