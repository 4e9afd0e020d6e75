WITH assigned AS (
    SELECT member_id, year(admit_date) AS measure_year, facility_id AS provider_id
    FROM claims
    WHERE starts_with(service_line, 'O') AND member_id IS NOT NULL AND facility_id IS NOT NULL AND admit_date IS NOT NULL
    GROUP BY member_id, measure_year, provider_id
    QUALIFY row_number() OVER (
        PARTITION BY member_id, measure_year ORDER BY count(DISTINCT admit_date) DESC, max(admit_date) DESC, provider_id
    ) = 1
), counted AS (
    SELECT measure_year, provider_id, 1 AS members, 0 AS cases, 0 AS readmitted FROM assigned
    UNION ALL
    SELECT year(c.index_discharge_date), a.provider_id, 0, 1, (c.snfrm_numer_yn = 'Y')::INT
    FROM $snf_case_flags c
    LEFT JOIN assigned a ON a.member_id = c.member_id AND a.measure_year = year(c.index_discharge_date)
    WHERE c.snfrm_denom_yn = 'Y'
)
SELECT measure_year::INT AS measure_year, provider_id, sum(members)::BIGINT AS panel_members,
       sum(cases)::BIGINT AS denominator, sum(readmitted)::BIGINT AS numerator, numerator / nullif(denominator, 0) AS rate
FROM counted GROUP BY measure_year, provider_id
