SELECT line_id, i.member_id, case_id, admit_date, discharge_date, count(elig_month) AS enrollment_count
FROM $index_stays i
LEFT JOIN $covered_dates c ON c.member_id = i.member_id
 AND elig_month BETWEEN date_trunc('month', discharge_date - INTERVAL 12 MONTH)::DATE AND last_day(risk_window_end)
GROUP BY ALL
