SELECT member_id, case_id, facility_id, snfrm_numer_yn,
       row_number() OVER (stratum ORDER BY sha256(member_id || '|' || case_id), member_id)::INT AS draw_no,
       count(*) OVER stratum / least(count(*) OVER stratum, 5) AS weight
FROM $denominator_cases WHERE facility_id IS NOT NULL
WINDOW stratum AS (PARTITION BY facility_id, snfrm_numer_yn)
QUALIFY draw_no <= 5
