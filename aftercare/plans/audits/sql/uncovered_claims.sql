WITH months AS (
    SELECT member_id, date_trunc('month', elig_month)::DATE AS service_month, count(*) FILTER (cover_medical = 'Y') AS covering_rows
    FROM coverage GROUP BY ALL
), lines AS (
    SELECT line_id, member_id, date_trunc('month', admit_date)::DATE AS service_month
    FROM claims WHERE member_id IS NOT NULL AND admit_date IS NOT NULL
)
SELECT line_id, member_id, service_month,
       CASE WHEN covering_rows = 0 THEN 'month_not_covered'
            WHEN member_id IN (SELECT member_id FROM coverage) THEN 'month_missing'
            ELSE 'never_listed' END AS reason
FROM lines LEFT JOIN months USING (member_id, service_month) WHERE coalesce(covering_rows, 0) = 0
