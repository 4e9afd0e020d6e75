SELECT member_id, admit_date, count(*) FILTER (discharge_status IN ('07', '20')) > 0 AS adverse
FROM $inpatient_stays WHERE stay_type = 'SNF' GROUP BY ALL
