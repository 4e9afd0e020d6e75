SELECT delivery_id, delivery_accepted AS accepted, count(*) FILTER (status <> 'ok') AS faulty_files,
       sum(if(delivery_accepted AND file_name = 'claims.csv', data_rows, 0))::BIGINT AS claim_rows,
       sum(if(delivery_accepted AND file_name = 'members.csv', data_rows, 0))::BIGINT AS member_rows,
       sum(if(delivery_accepted AND file_name = 'coverage.csv', data_rows, 0))::BIGINT AS coverage_rows,
       sum(if(delivery_accepted AND file_name = 'codes.csv', data_rows, 0))::BIGINT AS code_rows
FROM $load_table_set GROUP BY ALL
