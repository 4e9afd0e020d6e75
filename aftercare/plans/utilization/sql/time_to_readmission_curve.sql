WITH acute AS (
    SELECT * FROM $inpatient_stays WHERE stay_type = 'IP_Acute' AND admit_date <= $last_receipt_date
), followed AS (
    SELECT min(n.admit_date) IS NOT NULL AS returned, coalesce(min(n.admit_date), $last_receipt_date) - i.discharge_date AS days
    FROM $transferred_stays i
    LEFT JOIN acute n ON n.member_id = i.member_id AND n.line_id <> i.line_id AND n.admit_date > i.discharge_date
    WHERE i.discharge_date < $last_receipt_date GROUP BY i.line_id, i.discharge_date
), life_table AS (
    SELECT day_no::INT AS day_no, count(*) AS at_risk, count(*) FILTER (days = day_no AND returned) AS readmitted,
           count(*) FILTER (days = day_no AND NOT returned) AS censored
    FROM range(1, 91) calendar(day_no) JOIN followed ON days >= day_no GROUP BY ALL
)
SELECT *, product(1 - readmitted / at_risk) OVER (ORDER BY day_no) AS still_out FROM life_table
