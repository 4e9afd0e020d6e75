-- Each denominator case with the risk factors of its index stay.
WITH stays AS $inpatient_stays
SELECT c.member_id, c.case_id, c.facility_id, readmitted,
       ((i.discharge_date - dob) / 365.25::DOUBLE - 78) / 10 AS age,
       least(greatest(i.discharge_date - i.admit_date, 0), 30) / 10 AS stay_length,
       least((SELECT count(*) FROM stays p WHERE p.member_id = i.member_id AND p.stay_type = 'IP_Acute'
                 AND i.discharge_date - p.discharge_date BETWEEN 1 AND 365), 5) AS prior_stays,
       coalesce(nullif(left(i.principal_dx, 1), ''), 'unknown') AS dx_chapter
FROM $denominator_cases c JOIN $birth_dates b USING (member_id) JOIN stays i ON i.line_id = index_line_id
