WITH cells AS (
    SELECT 'claims' AS table_name, * FROM (
        UNPIVOT (SELECT * EXCLUDE (line_id, admit_date, discharge_date, admits, received_at) FROM claims)
        ON COLUMNS(*) INTO NAME column_name VALUE old_value
    )
    UNION ALL SELECT 'members', 'member_id', member_id FROM members
    UNION ALL SELECT 'coverage', 'member_id', member_id FROM coverage
    UNION ALL SELECT 'coverage', 'cover_medical', cover_medical FROM coverage
    UNION ALL SELECT 'codes', 'code', code FROM codes
), steps AS (
    SELECT *, column_name IN ('principal_dx', 'code') AS is_code,
           trim(IF(is_code, replace(old_value, '.', ''), old_value), ' ') AS bare,
           translate(bare, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS raised,
           translate(bare, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
           nullif(CASE
               WHEN is_code THEN IF(regexp_full_match(raised, '[A-Z0-9]*'), raised, old_value)
               WHEN column_name IN ('member_id', 'cover_medical') OR ends_with(column_name, '_yn') THEN raised
               WHEN column_name = 'service_line' THEN left(raised, 1) || substr(lowered, 2)
               WHEN column_name = 'discharge_status' AND regexp_full_match(bare, '[0-9]') THEN '0' || bare
               ELSE bare
           END, '') AS new_value
    FROM cells
)
SELECT table_name, column_name, old_value, new_value, count(*) AS repaired_rows
FROM steps WHERE old_value IS DISTINCT FROM new_value GROUP BY ALL
