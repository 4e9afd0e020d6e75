WITH cells AS (
    SELECT delivery_id, file_name, line_no, line_text, len(fields) AS found, field_no, field_name, datatype,
           fields[field_no] AS text,
           text <> '' AND CASE datatype
               WHEN 'long' THEN NOT regexp_full_match(text, '[+-]?[0-9]+') OR try_cast(text AS BIGINT) IS NULL
               WHEN 'date' THEN NOT regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                OR starts_with(text, '0000') OR try_cast(text AS DATE) IS NULL
           END AS faulty
    FROM $delivered_rows r JOIN schema_fields USING (file_name)
), verdicts AS (
    SELECT delivery_id, file_name, line_no, line_text,
           CASE WHEN found < count(*) THEN 'too_few_fields'
                WHEN found > count(*) THEN 'too_many_fields'
                ELSE 'bad_' || arg_min(datatype, field_no) FILTER (faulty) END AS reason,
           CASE WHEN found = count(*) THEN arg_min(field_name, field_no) FILTER (faulty) END AS field_name
    FROM cells GROUP BY delivery_id, file_name, line_no, line_text, found
)
SELECT * FROM verdicts WHERE reason IS NOT NULL
