WITH described AS (
    SELECT year(discharge_date)::VARCHAR AS year, (discharge_date - dob) / 365.25 AS age,
           CASE WHEN age < 75 THEN '65-74' WHEN age < 85 THEN '75-84' ELSE '85+' END AS band,
           coalesce(nullif(left(principal_dx, 1), ''), 'unknown') AS chapter, readmitted
    FROM $denominator_cases d JOIN $birth_dates b USING (member_id) JOIN claims ON line_id = index_line_id
)
SELECT coalesce(year, 'ALL') AS discharge_year, coalesce(band, 'ALL') AS age_band, coalesce(chapter, 'ALL') AS dx_chapter,
       count(*) AS denominator, count(*) FILTER (readmitted) AS numerator, numerator / denominator AS rate
FROM described GROUP BY CUBE (year, band, chapter) HAVING count(*) > 0
