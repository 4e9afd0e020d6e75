SELECT column_name, count(expected_value) AS expected_rows, count(actual_value) AS actual_rows,
       count(line_id) FILTER (actual_value IS NULL) AS missing_rows, count(line_id) FILTER (expected_value IS NULL) AS extra_rows,
       count(line_id) FILTER (expected_value <> actual_value) AS differing_rows,
       missing_rows + extra_rows + differing_rows = 0 AS passed
FROM (VALUES ('snfrm_numer_yn'), ('snfrm_denom_yn')) flags(column_name) LEFT JOIN $paired_flags p USING (column_name)
GROUP BY column_name
