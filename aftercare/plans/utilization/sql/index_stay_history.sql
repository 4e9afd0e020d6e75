SELECT i.line_id, count(c.line_id) AS history_lines,
       count(DISTINCT c.admit_date) FILTER (starts_with(c.service_line, 'I')) AS inpatient_dates,
       count(DISTINCT c.admit_date) FILTER (starts_with(c.service_line, 'O')) AS outpatient_dates,
       count(DISTINCT c.admit_date) FILTER (starts_with(c.service_line, 'P')) AS doctor_dates,
       count(DISTINCT c.admit_date) FILTER (starts_with(c.service_line, 'R')) AS pharmacy_dates,
       count(DISTINCT nullif(c.principal_dx, '')) AS diagnoses,
       list_sort(coalesce(list(DISTINCT left(c.principal_dx, 1)) FILTER (c.principal_dx != ''), [])) AS dx_chapters,
       (i.admit_date - max(c.admit_date))::INT AS days_since_care
FROM (SELECT DISTINCT line_id, member_id, admit_date, discharge_date FROM $index_stays) i
LEFT JOIN (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_on FROM claims) c
    ON c.member_id = i.member_id AND c.received_on <= i.discharge_date AND c.admit_date < i.admit_date
    AND c.admit_date >= (date_trunc('month', i.discharge_date) - INTERVAL 12 MONTH)::DATE
GROUP BY i.line_id, i.admit_date
