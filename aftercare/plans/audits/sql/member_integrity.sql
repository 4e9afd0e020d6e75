WITH ids AS (
    SELECT member_id, translate(trim(member_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
    FROM (SELECT member_id FROM claims UNION SELECT member_id FROM members UNION SELECT member_id FROM coverage)
    WHERE member_id IS NOT NULL
), counted AS (
    SELECT member_id,
           (SELECT count(*) FROM claims t WHERE t.member_id = ids.member_id) AS claim_lines,
           (SELECT count(*) FROM members t WHERE t.member_id = ids.member_id) AS member_rows,
           (SELECT count(*) FROM coverage t WHERE t.member_id = ids.member_id) AS coverage_rows,
           (SELECT count(DISTINCT dob) FROM members t WHERE t.member_id = ids.member_id) AS dobs,
           plain IN (SELECT plain FROM ids JOIN members USING (member_id)) AS resembles
    FROM ids
), judged AS (
    SELECT member_id, claim_lines, member_rows, coverage_rows,
           list_filter([
               CASE WHEN member_rows = 0 THEN 'not_in_members' END,
               CASE WHEN member_rows = 0 AND resembles THEN 'misspelt' END,
               CASE WHEN member_rows > 1 THEN 'repeated' END,
               CASE WHEN member_rows > 0 AND dobs = 0 THEN 'no_dob' END,
               CASE WHEN dobs > 1 THEN 'several_dobs' END,
               CASE WHEN coverage_rows = 0 THEN 'no_coverage' END
           ], lambda issue: issue IS NOT NULL) AS issues
    FROM counted
)
SELECT * FROM judged WHERE len(issues) > 0
