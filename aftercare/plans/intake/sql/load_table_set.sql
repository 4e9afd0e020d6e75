WITH headers AS (
    SELECT file_name, string_agg(field_name, ',' ORDER BY field_no) AS header FROM schema_fields GROUP BY file_name
), files AS (
    SELECT delivery_id, file_name, count(*) FILTER (line_no <> 1 AND l.line_text <> '') AS data_rows,
           CASE WHEN header IS NOT NULL THEN count(q.reason) END AS malformed_rows,
           CASE WHEN header IS NOT NULL THEN bool_or(line_no = 1 AND l.line_text = header) END AS header_matches,
           CASE WHEN header IS NULL THEN 'no_schema' WHEN count(q.reason) > 0 THEN 'malformed' ELSE 'ok' END AS status
    FROM delivery_lines l LEFT JOIN headers USING (file_name)
    LEFT JOIN $quarantine_malformed_rows q USING (delivery_id, file_name, line_no)
    GROUP BY delivery_id, file_name, header
)
SELECT *, bool_and(status = 'ok') OVER (PARTITION BY delivery_id) AS delivery_accepted FROM files
