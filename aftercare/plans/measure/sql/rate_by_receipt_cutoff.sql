-- Each cutoff gets its own copy of every member, named by the year and the id, and its own line ids.
WITH dated AS (
    SELECT *, year(make_timestamp(epoch_us(received_at))) AS receipt_year FROM claims
), cutoffs AS (
    SELECT DISTINCT receipt_year AS cutoff FROM dated
), known_claims AS (
    SELECT dated.* REPLACE (row_number() OVER (ORDER BY cutoff, line_id) AS line_id, cutoff || '|' || member_id AS member_id)
    FROM dated JOIN cutoffs ON receipt_year <= cutoff
), known_members AS (
    SELECT * REPLACE (unnest((SELECT list(cutoff) FROM cutoffs)) || '|' || member_id AS member_id) FROM members
), known_coverage AS (
    SELECT * REPLACE (unnest((SELECT list(cutoff) FROM cutoffs)) || '|' || member_id AS member_id) FROM coverage
), cases AS (
    WITH claims AS (FROM known_claims), members AS (FROM known_members), coverage AS (FROM known_coverage)
    SELECT * FROM $denominator_cases
)
SELECT split_part(member_id, '|', 1)::INT AS cutoff_year, date_trunc('quarter', index_discharge_date)::DATE AS discharge_quarter,
       count(*) AS denominator, count(*) FILTER (readmitted) AS numerator, numerator / denominator AS rate
FROM cases GROUP BY cutoff_year, discharge_quarter
