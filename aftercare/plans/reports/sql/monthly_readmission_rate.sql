WITH months AS (
    SELECT date_trunc('month', index_discharge_date)::DATE AS discharge_month,
           count(*) AS denominator, count(*) FILTER (readmitted) AS numerator
    FROM $denominator_cases GROUP BY ALL
)
SELECT *, numerator / denominator AS rate,
       (sum(denominator) OVER last_year)::BIGINT AS denominator_12m, (sum(numerator) OVER last_year)::BIGINT AS numerator_12m,
       numerator_12m / denominator_12m AS rate_12m
FROM months
WINDOW last_year AS (ORDER BY discharge_month RANGE INTERVAL 11 MONTH PRECEDING)
