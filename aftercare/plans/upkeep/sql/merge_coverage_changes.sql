WITH versions AS (
    SELECT member_id, elig_month, bool_or(cover_medical = 'Y') AS covered, NULL AS change_id, 'upsert' AS change_type
    FROM coverage GROUP BY member_id, elig_month
    UNION ALL
    SELECT member_id, elig_month, cover_medical = 'Y', change_id, change_type
    FROM coverage_changes WHERE change_type IN ('upsert', 'void')
)
SELECT member_id, elig_month, CASE WHEN covered THEN 'Y' ELSE 'N' END AS cover_medical
FROM versions WHERE member_id IS NOT NULL AND elig_month IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY member_id, elig_month ORDER BY change_id DESC NULLS LAST) = 1 AND change_type = 'upsert'
