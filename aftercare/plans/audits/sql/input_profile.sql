WITH cells AS (
    SELECT 'claims' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM claims) UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'members', * FROM (SELECT COLUMNS(*)::VARCHAR FROM members) UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'coverage', * FROM (SELECT COLUMNS(*)::VARCHAR FROM coverage) UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
    UNION ALL
    SELECT 'codes', 'code', code FROM codes
), declared AS (
    SELECT 'claims' AS table_name, column_name, column_type FROM (DESCRIBE SELECT * FROM claims)
    UNION ALL SELECT 'members', column_name, column_type FROM (DESCRIBE SELECT * FROM members)
    UNION ALL SELECT 'coverage', column_name, column_type FROM (DESCRIBE SELECT * FROM coverage)
    UNION ALL SELECT 'codes', column_name, column_type FROM (DESCRIBE SELECT * FROM codes)
)
SELECT table_name, column_name, count(cells.column_name) AS row_count, count(cells.column_name) - count(text) AS null_values,
       count(DISTINCT text) AS distinct_values,
       CASE WHEN column_type = 'VARCHAR' THEN count(*) FILTER (starts_with(text, ' ') OR ends_with(text, ' ')) END AS padded,
       CASE WHEN column_type = 'VARCHAR' THEN max(length(text))::INT END AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name) GROUP BY table_name, column_name, column_type
