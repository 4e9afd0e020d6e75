WITH cases AS $denominator_cases, facilities AS (
    SELECT facility_id, count(*) AS n, count(*) FILTER (readmitted) AS k, k / n AS p, 1.96::DOUBLE AS z
    FROM cases WHERE facility_id IS NOT NULL GROUP BY facility_id
), scored AS (
    SELECT *, (SELECT avg(readmitted::INT) FROM cases) AS overall,
           (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS spread
    FROM facilities
)
SELECT facility_id, n AS denominator, k AS numerator, p AS rate,
       if(k = 0, 0, centre - spread) AS rate_low, if(k = n, 1, centre + spread) AS rate_high,
       CASE WHEN rate_high < overall THEN 'better' WHEN rate_low > overall THEN 'worse' ELSE 'average' END AS standing,
       CASE WHEN n >= 25 THEN rank() OVER (PARTITION BY n >= 25 ORDER BY p) END::INT AS rate_rank
FROM scored
