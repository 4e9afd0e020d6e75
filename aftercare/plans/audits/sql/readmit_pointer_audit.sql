WITH stays AS (
    SELECT *, nullif(readmit_case_id, 'none') AS pointer, readmit_yn IS NOT DISTINCT FROM 'Y' AS flagged FROM $inpatient_stays
)
SELECT s.line_id, count(t.line_id) AS targets,
       CASE WHEN s.pointer IS NULL THEN 'flag_without_pointer'
            WHEN NOT s.flagged THEN 'pointer_without_flag'
            WHEN targets = 0 THEN 'dangling'
            WHEN targets > 1 THEN 'ambiguous'
            WHEN bool_or(t.line_id = s.line_id) THEN 'self'
            WHEN bool_or(t.stay_type <> 'IP_Acute') THEN 'not_acute'
            WHEN bool_or(t.admit_date IS NULL OR t.admit_date - s.discharge_date NOT BETWEEN 0 AND 30) THEN 'outside_window'
            ELSE 'ok' END AS finding
FROM stays s LEFT JOIN stays t ON t.member_id = s.member_id AND t.case_id = s.pointer
WHERE s.flagged OR s.pointer IS NOT NULL
GROUP BY s.line_id, s.pointer, s.flagged
