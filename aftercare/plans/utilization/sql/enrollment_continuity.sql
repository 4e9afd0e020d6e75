WITH months AS (
    SELECT line_id, member_id, unnest(generate_series(window_start, window_end, INTERVAL 1 MONTH))::DATE AS month_start
    FROM $transferred_stays i JOIN $enrollment_windows w USING (line_id)
), marked AS (
    SELECT line_id, c.month_start IS NOT NULL AS covered,
           count(c.month_start) OVER (PARTITION BY line_id ORDER BY m.month_start) AS run
    FROM months m LEFT JOIN $covered_months c ON c.member_id = m.member_id AND c.month_start = m.month_start
), runs AS (
    SELECT line_id, count(*) AS months, count(*) FILTER (NOT covered) AS gap FROM marked GROUP BY line_id, run
)
SELECT line_id, sum(months)::INT AS window_months, sum(months - gap)::INT AS covered_months, max(gap)::INT AS longest_gap,
       enrolled AS passes_measure
FROM runs JOIN $enrollment_marker e USING (line_id) GROUP BY line_id, enrolled
