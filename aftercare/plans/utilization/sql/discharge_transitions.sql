WITH followed AS (
    SELECT stay_type AS from_type, coalesce(lead(stay_type) OVER member, 'none') AS to_type,
           lead(admit_date) OVER member - discharge_date AS gap
    FROM $inpatient_stays WHERE admit_date <= discharge_date
    WINDOW member AS (PARTITION BY member_id ORDER BY admit_date, discharge_date)
)
SELECT from_type, to_type,
       CASE WHEN gap < 0 THEN 'overlap' WHEN gap <= 1 THEN 'direct' WHEN gap <= 30 THEN 'within_30'
            WHEN gap > 30 THEN 'later' ELSE 'none' END AS gap_band,
       count(*) AS stays, count(*) / sum(count(*)) OVER (PARTITION BY from_type) AS share
FROM followed GROUP BY from_type, to_type, gap_band
