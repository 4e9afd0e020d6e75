WITH lines AS (
    SELECT *, make_timestamp(epoch_us(received_at))::DATE - discharge_date > 90 AS late
    FROM claims JOIN $line_stay_types t USING (line_id) WHERE discharge_date IS NOT NULL
)
SELECT date_trunc('week', discharge_date)::DATE AS week_start, stay_type, count(*) FILTER (NOT late) AS timely_lines,
       count(*) FILTER (late) AS late_lines, coalesce(sum(admits) FILTER (NOT late), 0)::BIGINT AS timely_admits
FROM lines GROUP BY ALL
