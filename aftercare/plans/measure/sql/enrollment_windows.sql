SELECT line_id,
       date_trunc('month', discharge_date - INTERVAL 12 MONTH)::DATE AS window_start,
       last_day(discharge_date + 30) AS window_end
FROM $transferred_stays
