-- Lines are renumbered in the order of the tie-break, which gives the measure unique ids.
WITH accepted AS (
    SELECT DISTINCT delivery_id FROM $load_table_set WHERE delivery_accepted
), other_rows AS (
    SELECT file_name, list_transform(fields, lambda text: nullif(text, '')) AS f FROM $delivered_rows r JOIN accepted USING (delivery_id)
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY line_id NULLS LAST, delivery_id, line_no) AS row_id
    FROM $scan_csv_strict s JOIN accepted USING (delivery_id)
), flags AS (
    WITH claims AS (SELECT * REPLACE (row_id AS line_id), NULL::VARCHAR AS facility_id FROM numbered),
         members AS (SELECT f[1] AS member_id, try_cast(f[2] AS DATE) AS dob FROM other_rows WHERE file_name = 'members.csv'),
         coverage AS (SELECT f[1] AS member_id, try_cast(f[2] AS DATE) AS elig_month, f[3] AS cover_medical
                      FROM other_rows WHERE file_name = 'coverage.csv'),
         codes AS (SELECT f[1] AS code FROM other_rows WHERE file_name = 'codes.csv')
    SELECT * FROM $snf_readmission
)
SELECT delivery_id, line_no, n.line_id, snfrm_numer_yn, snfrm_denom_yn FROM numbered n JOIN flags f ON f.line_id = n.row_id
