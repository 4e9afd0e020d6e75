WITH followed AS (
    SELECT s.line_id, s.member_id, min(c.admit_date - s.discharge_date)::INT AS days_to_snf,
           s.snf_transfer_yn IS NOT DISTINCT FROM 'Y' AS flagged
    FROM $inpatient_stays s
    LEFT JOIN (SELECT * FROM claims WHERE service_line = 'I31') c ON c.member_id = s.member_id AND c.admit_date >= s.discharge_date
    WHERE s.stay_type = 'IP_Acute' GROUP BY ALL
)
SELECT line_id, member_id, days_to_snf, if(flagged, 'flag_without_snf', 'snf_without_flag') AS finding
FROM followed WHERE flagged <> coalesce(days_to_snf IN (0, 1), false)
