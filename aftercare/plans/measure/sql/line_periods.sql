SELECT line_id, coalesce(stay_type, 'Other') AS service_group, printf('%d-%02d', year(discharge_date), month(discharge_date)) AS period
FROM claims LEFT JOIN $line_stay_types t USING (line_id)
WHERE discharge_date IS NOT NULL
