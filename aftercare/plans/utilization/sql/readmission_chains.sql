WITH RECURSIVE stays AS $inpatient_stays, links AS (
    SELECT s.line_id, s.member_id, min(t.line_id) AS successor
    FROM stays s JOIN stays t ON t.member_id = s.member_id AND t.case_id = s.readmit_case_id
    WHERE s.readmit_yn = 'Y' GROUP BY ALL
), walks AS (
    SELECT line_id, member_id, line_id AS last_line_id, [line_id] AS visited FROM links
    UNION ALL
    SELECT w.line_id, w.member_id, successor, list_append(visited, successor)
    FROM walks w JOIN links l ON l.line_id = w.last_line_id WHERE NOT list_contains(visited, successor)
)
SELECT line_id, member_id, last_line_id, (len(visited) - 1)::INT AS hops, last_line_id IN (SELECT line_id FROM links) AS circular
FROM walks
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY len(visited) DESC) = 1
