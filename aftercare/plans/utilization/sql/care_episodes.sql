WITH marked AS (
    SELECT *, coalesce(admit_date - max(discharge_date) OVER earlier > 1, true) AS opens
    FROM $inpatient_stays WHERE admit_date <= discharge_date
    WINDOW earlier AS (PARTITION BY member_id ORDER BY admit_date, discharge_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY member_id ORDER BY admit_date, discharge_date) AS episode FROM marked
)
SELECT member_id, min(admit_date) AS episode_start, max(discharge_date) AS episode_end,
       count(*) FILTER (stay_type = 'IP_Acute') AS acute_stays, count(*) FILTER (stay_type = 'SNF') AS snf_stays,
       count(*) FILTER (stay_type = 'IP_Rehab') AS rehab_stays, first(line_id ORDER BY admit_date, discharge_date) AS first_line_id
FROM numbered GROUP BY member_id, episode
