WITH nights AS (
    SELECT facility_id, admit_date,
           admit_date + unnest(range(least(discharge_date, $last_receipt_date + 1) - admit_date))::INT AS census_date
    FROM $inpatient_stays WHERE stay_type = 'SNF' AND facility_id IS NOT NULL
)
SELECT facility_id, census_date, count(*) AS stays, count(*) FILTER (admit_date = census_date) AS admissions
FROM nights GROUP BY ALL
