SELECT *, CASE WHEN actual_value IS NULL THEN 'missing' WHEN expected_value IS NULL THEN 'extra' ELSE 'changed' END AS kind
FROM $paired_flags WHERE expected_value IS DISTINCT FROM actual_value
