WITH sound AS (
    SELECT delivery_id, line_no, list_transform(fields, lambda text: nullif(text, '')) AS f
    FROM $delivered_rows r ANTI JOIN $quarantine_malformed_rows q USING (delivery_id, file_name)
    WHERE file_name = 'claims.csv'
)
SELECT delivery_id, line_no, try_cast(f[1] AS BIGINT) AS line_id, f[2] AS member_id, f[3] AS case_id, f[4] AS discharge_status,
       try_cast(f[5] AS DATE) AS admit_date, try_cast(f[6] AS DATE) AS discharge_date, f[7] AS snf_transfer_yn,
       f[8] AS planned_eligible_yn, f[9] AS planned_yn, f[10] AS readmit_potential_yn, f[11] AS readmit_yn,
       f[12] AS readmit_case_id, try_cast(f[13] AS BIGINT) AS admits, f[14] AS principal_dx, f[15] AS service_line
FROM sound
