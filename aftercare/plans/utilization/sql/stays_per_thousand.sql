WITH counted AS (
    SELECT member_id, month_start, unnest(['IP_Acute', 'SNF', 'IP_Rehab']) AS stay_type
    FROM $covered_months c JOIN $birth_dates b USING (member_id) WHERE last_day(month_start) - dob >= 23742
), stays AS (
    SELECT *, date_trunc('month', discharge_date)::DATE AS month_start FROM $inpatient_stays
)
SELECT month_start, stay_type, count(DISTINCT member_id) AS member_months, count(line_id) AS stays,
       12000 * count(line_id) / member_months AS per_thousand
FROM counted LEFT JOIN stays USING (member_id, month_start, stay_type) GROUP BY month_start, stay_type
