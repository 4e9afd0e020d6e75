WITH unexcluded AS (
    WITH codes AS (SELECT '' AS code WHERE false) SELECT * FROM $measure_flags
), matched AS (
    SELECT principal_dx AS code, line_id, snfrm_denom_yn, snfrm_numer_yn FROM unexcluded JOIN claims USING (line_id)
)
SELECT code, count(DISTINCT line_id) AS matched_stays,
       count(DISTINCT line_id) FILTER (snfrm_denom_yn = 'Y') AS lost_denominator,
       count(DISTINCT line_id) FILTER (snfrm_numer_yn = 'Y') AS lost_numerator
FROM codes LEFT JOIN matched USING (code)
WHERE code IS NOT NULL GROUP BY code
