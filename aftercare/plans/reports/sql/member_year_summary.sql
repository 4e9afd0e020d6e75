WITH cases AS $denominator_cases, years AS (
    SELECT member_id, year(discharge_date)::INT AS discharge_year, count(*) FILTER (stay_type = 'IP_Acute') AS acute_stays,
           count(*) FILTER (stay_type = 'SNF') AS snf_stays, count(*) FILTER (stay_type = 'IP_Rehab') AS rehab_stays
    FROM $inpatient_stays GROUP BY ALL
)
SELECT *,
       (SELECT count(*) FROM cases c WHERE c.member_id = y.member_id AND year(index_discharge_date) = discharge_year) AS denominator,
       (SELECT count(*) FROM cases c
        WHERE c.member_id = y.member_id AND year(index_discharge_date) = discharge_year AND readmitted) AS numerator,
       (SELECT count(DISTINCT month(elig_month)) FROM coverage c
        WHERE c.member_id = y.member_id AND year(elig_month) = discharge_year AND cover_medical = 'Y') AS covered_months
FROM years y
