WITH cases AS (
    SELECT facility_id, readmitted::INT AS outcome, avg(outcome) OVER (PARTITION BY facility_id) AS own_rate,
           avg(outcome) OVER () AS overall, count(*) OVER (PARTITION BY facility_id) AS size
    FROM $denominator_cases WHERE facility_id IS NOT NULL
), squares AS (
    SELECT sum(pow(own_rate - overall, 2)) / nullif(count(DISTINCT facility_id) - 1, 0) AS among,
           sum(pow(outcome - own_rate, 2)) / nullif(count(*) - count(DISTINCT facility_id), 0) AS noise,
           (count(*) - avg(size)) / nullif(count(DISTINCT facility_id) - 1, 0) AS typical_size,
           greatest(among - noise, 0) / typical_size AS signal
    FROM cases
), facilities AS (
    SELECT facility_id, count(*) AS denominator, sum(outcome)::BIGINT AS numerator, numerator / denominator AS rate
    FROM cases GROUP BY facility_id
)
SELECT *, (SELECT signal / nullif(signal + noise / denominator, 0) FROM squares) AS reliability FROM facilities
