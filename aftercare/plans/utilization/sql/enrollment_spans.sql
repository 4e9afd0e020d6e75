WITH runs AS (
    SELECT *, year(month_start) * 12 + month(month_start) - row_number() OVER (PARTITION BY member_id ORDER BY month_start) AS run
    FROM $covered_months
)
SELECT member_id, min(month_start) AS span_start, last_day(max(month_start)) AS span_end, count(*)::INT AS months
FROM runs GROUP BY member_id, run
