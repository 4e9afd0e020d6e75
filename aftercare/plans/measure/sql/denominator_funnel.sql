WITH rules(rule_no, reason) AS (
    VALUES (1, 'no_potential'), (2, 'excluded_diagnosis'), (3, 'several_snf'), (4, 'rehab'),
           (5, 'adverse_discharge'), (6, 'no_snf_stay'), (7, 'enrollment'), (8, 'missing_key')
), failures AS (
    SELECT * FROM (SELECT line_id, len(reasons) AS failed, unnest(reasons) AS reason FROM $index_exclusion_reasons)
    JOIN rules USING (reason)
)
SELECT rule_no, reason,
       (SELECT count(*) FROM failures f WHERE f.rule_no = r.rule_no) AS failing,
       (SELECT count(*) FROM failures f WHERE f.rule_no = r.rule_no AND failed = 1) AS failing_only,
       (SELECT count(*) FROM $transferred_stays)
           - (SELECT count(DISTINCT line_id) FROM failures f WHERE f.rule_no <= r.rule_no) AS remaining
FROM rules r
