WITH variants(variant, age_days, window_days, months, gap_days) AS (
    VALUES ('standard', 23742, 30, 13, 1), ('age_18', 6575, 30, 13, 1), ('window_14', 23742, 14, 13, 1),
           ('window_60', 23742, 60, 13, 1), ('months_11', 23742, 30, 11, 1), ('gap_3', 23742, 30, 13, 3)
), stays AS (
    SELECT v.*, c.*, k.stay_type
    FROM $one_line_per_stay k JOIN claims c USING (line_id) JOIN $birth_dates b ON b.member_id = c.member_id
    JOIN variants v ON c.discharge_date - b.dob >= v.age_days
), index_rows AS (
    SELECT * FROM stays WHERE stay_type = 'IP_Acute' AND snf_transfer_yn = 'Y'
), links AS (
    SELECT i.variant, i.line_id, t.planned_eligible_yn = 'Y' AND t.planned_yn = 'N' AS unplanned, count(*) AS group_links,
           sum(count(*)) OVER (PARTITION BY i.variant, i.line_id) AS stay_links
    FROM index_rows i LEFT JOIN stays t ON t.variant = i.variant AND t.member_id = i.member_id AND t.case_id = i.readmit_case_id
    GROUP BY i.variant, i.line_id, t.planned_eligible_yn, t.planned_yn
), starts AS (
    SELECT variant, member_id, stay_type AS kind, admit_date AS began, bool_or(discharge_status IN ('07', '20')) AS adverse
    FROM stays GROUP BY ALL
), admissions AS (
    SELECT variant, line_id,
           count(*) FILTER (kind = 'SNF' AND began - discharge_date BETWEEN 0 AND window_days) AS snf_in_window,
           count(*) FILTER (kind = 'IP_Rehab' AND began - discharge_date BETWEEN 0 AND window_days) AS rehab_in_window,
           count(*) FILTER (kind = 'SNF') AS snf_ever,
           count(*) FILTER (kind = 'IP_Rehab') AS rehab_ever,
           count(*) FILTER (kind = 'SNF' AND adverse) AS adverse_ever
    FROM index_rows JOIN starts USING (variant, member_id) GROUP BY ALL
), cover AS (
    SELECT variant, line_id, count(*) AS covered
    FROM index_rows JOIN $covered_dates c USING (member_id)
    WHERE elig_month BETWEEN date_trunc('month', discharge_date - INTERVAL 12 MONTH)::DATE AND last_day(discharge_date + window_days)
    GROUP BY ALL
), counted AS (
    SELECT variant, member_id, discharge_date, gap_days, readmit_yn = 'Y' AND unplanned AS readmitted
    FROM index_rows JOIN links USING (variant, line_id) JOIN admissions USING (variant, line_id) JOIN cover USING (variant, line_id)
    WHERE readmit_potential_yn = 'Y' AND case_id IS NOT NULL AND admit_date IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM codes WHERE code = principal_dx)
      AND snf_ever > 0 AND adverse_ever = 0 AND rehab_in_window = 0
      AND group_links * snf_in_window * greatest(rehab_ever, 1) <= 1 AND stay_links * covered >= months
), cases AS (
    SELECT variant, c.member_id, c.case_id, bool_or(readmitted) AS readmitted
    FROM counted i JOIN claims c ON c.member_id = i.member_id AND c.admit_date - i.discharge_date BETWEEN 0 AND gap_days
    WHERE c.service_line = 'I31' AND c.case_id IS NOT NULL GROUP BY ALL
)
SELECT variant, count(case_id) AS denominator, count(*) FILTER (readmitted) AS numerator, numerator / nullif(denominator, 0) AS rate
FROM variants LEFT JOIN cases USING (variant) GROUP BY variant
