WITH lines AS (
    SELECT s.line_id AS kept, c.admits IS NOT DISTINCT FROM s.admits AS tied, c.*
    FROM $inpatient_stays s JOIN $candidate_lines c
      ON c.member_id = s.member_id AND c.admit_date IS NOT DISTINCT FROM s.admit_date AND c.discharge_date = s.discharge_date
), cells AS (
    SELECT kept, tied, unnest(range(10)) AS place,
           unnest(['case_id', 'discharge_status', 'snf_transfer_yn', 'planned_eligible_yn', 'planned_yn',
                   'readmit_potential_yn', 'readmit_yn', 'readmit_case_id', 'principal_dx', 'service_line']) AS name,
           [unnest([case_id, discharge_status, snf_transfer_yn, planned_eligible_yn, planned_yn,
                    readmit_potential_yn, readmit_yn, readmit_case_id, principal_dx, service_line])] AS boxed
    FROM lines
), compared AS (
    SELECT kept, place, name, count(*) AS candidate_lines, count(*) FILTER (tied) AS tied_lines,
           count(DISTINCT boxed) > 1 AS differs, count(DISTINCT boxed) FILTER (tied) > 1 AS ties_differ
    FROM cells GROUP BY kept, place, name
)
SELECT kept AS line_id, candidate_lines, list(name ORDER BY place) AS differing, tied_lines, bool_or(ties_differ) AS tie_matters
FROM compared WHERE differs GROUP BY kept, candidate_lines, tied_lines
