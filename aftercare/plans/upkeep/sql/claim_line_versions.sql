WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY change_id NULLS FIRST)::INT AS version
    FROM (
        SELECT *, 'original' AS change_type FROM claims
        UNION BY NAME
        SELECT * FROM claim_changes WHERE line_id IS NOT NULL AND change_type IN ('upsert', 'void')
    )
)
SELECT v.line_id, v.version, v.change_id, v.change_type, n.change_id AS superseded_by,
       CASE WHEN v.change_type = 'upsert' AND p.change_type IN ('original', 'upsert') THEN list_filter([
           CASE WHEN v.member_id IS DISTINCT FROM p.member_id THEN 'member_id' END,
           CASE WHEN v.case_id IS DISTINCT FROM p.case_id THEN 'case_id' END,
           CASE WHEN v.discharge_status IS DISTINCT FROM p.discharge_status THEN 'discharge_status' END,
           CASE WHEN v.admit_date IS DISTINCT FROM p.admit_date THEN 'admit_date' END,
           CASE WHEN v.discharge_date IS DISTINCT FROM p.discharge_date THEN 'discharge_date' END,
           CASE WHEN v.snf_transfer_yn IS DISTINCT FROM p.snf_transfer_yn THEN 'snf_transfer_yn' END,
           CASE WHEN v.planned_eligible_yn IS DISTINCT FROM p.planned_eligible_yn THEN 'planned_eligible_yn' END,
           CASE WHEN v.planned_yn IS DISTINCT FROM p.planned_yn THEN 'planned_yn' END,
           CASE WHEN v.readmit_potential_yn IS DISTINCT FROM p.readmit_potential_yn THEN 'readmit_potential_yn' END,
           CASE WHEN v.readmit_yn IS DISTINCT FROM p.readmit_yn THEN 'readmit_yn' END,
           CASE WHEN v.readmit_case_id IS DISTINCT FROM p.readmit_case_id THEN 'readmit_case_id' END,
           CASE WHEN v.admits IS DISTINCT FROM p.admits THEN 'admits' END,
           CASE WHEN v.principal_dx IS DISTINCT FROM p.principal_dx THEN 'principal_dx' END,
           CASE WHEN v.service_line IS DISTINCT FROM p.service_line THEN 'service_line' END,
           CASE WHEN v.facility_id IS DISTINCT FROM p.facility_id THEN 'facility_id' END
       ], lambda name: name IS NOT NULL) ELSE [] END AS changed_columns
FROM versions v
LEFT JOIN versions p ON p.line_id = v.line_id AND p.version = v.version - 1
LEFT JOIN versions n ON n.line_id = v.line_id AND n.version = v.version + 1
