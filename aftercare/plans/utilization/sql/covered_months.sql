SELECT DISTINCT member_id, date_trunc('month', elig_month)::DATE AS month_start FROM $covered_dates
