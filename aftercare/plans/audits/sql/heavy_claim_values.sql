SELECT column_name, heavy_value, count(*) AS lines_estimate
FROM claims UNPIVOT (heavy_value FOR column_name IN (member_id, facility_id, principal_dx))
GROUP BY column_name, heavy_value
QUALIFY 100 * count(*) >= sum(count(*)) OVER (PARTITION BY column_name)
