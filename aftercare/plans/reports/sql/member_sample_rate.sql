SELECT year(index_discharge_date)::INT AS discharge_year, count(*) AS denominator, count(*) FILTER (readmitted) AS numerator,
       numerator / denominator AS rate, 8 * denominator AS estimated_cases
FROM $denominator_cases WHERE sha256(member_id) < '2'
GROUP BY discharge_year
