WITH cells AS (
    SELECT date_trunc('month', discharge_date)::DATE AS discharge_month,
           date_diff('month', discharge_date, make_timestamp(epoch_us(received_at))::DATE)::INT AS lag_months,
           count(*) AS claim_lines
    FROM claims WHERE starts_with(service_line, 'I') AND discharge_date IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(claim_lines) OVER (PARTITION BY discharge_month ORDER BY lag_months))::BIGINT AS lines_so_far,
       lines_so_far / sum(claim_lines) OVER (PARTITION BY discharge_month) AS completeness
FROM cells
