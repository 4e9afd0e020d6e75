-- Each overlap adds the nights that the stay's earlier overlaps have not covered.
WITH beds AS (SELECT * FROM $inpatient_stays WHERE admit_date < discharge_date), shared AS (
    SELECT s.line_id, s.member_id, greatest(s.admit_date, o.admit_date) AS since, least(s.discharge_date, o.discharge_date) AS until
    FROM beds s JOIN beds o
      ON o.member_id = s.member_id AND o.line_id <> s.line_id AND o.admit_date < s.discharge_date AND s.admit_date < o.discharge_date
), added AS (
    SELECT *, until - greatest(since, max(until) OVER earlier) AS nights FROM shared
    WINDOW earlier AS (PARTITION BY line_id ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT line_id, member_id, count(*) AS other_stays, sum(greatest(nights, 0))::BIGINT AS shared_nights FROM added GROUP BY ALL
