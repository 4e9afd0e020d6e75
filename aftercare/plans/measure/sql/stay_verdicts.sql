SELECT f.member_id, admit_date, discharge_date, coalesce(reasons, []) AS reasons,
       CASE WHEN max(snfrm_numer_yn) = 'Y' THEN 'numerator'
            WHEN max(snfrm_denom_yn) = 'Y' THEN 'denominator'
            ELSE 'excluded' END AS verdict
FROM $measure_flags f LEFT JOIN $index_exclusion_reasons r USING (line_id)
GROUP BY ALL
