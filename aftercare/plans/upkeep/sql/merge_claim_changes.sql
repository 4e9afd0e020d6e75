WITH deciding AS (
    SELECT * FROM claim_changes WHERE line_id IS NOT NULL AND change_type IN ('upsert', 'void')
    QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY change_id DESC) = 1
)
SELECT * FROM claims WHERE line_id NOT IN (SELECT line_id FROM deciding)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_type) FROM deciding WHERE change_type = 'upsert'
