SELECT line_id,
       CASE WHEN case_id IS NOT NULL THEN 'Y' ELSE 'N' END AS has_case_yn,
       CASE WHEN discharge_status IN ('07', '20') THEN 'Y' ELSE 'N' END AS adverse_status_yn,
       CASE WHEN make_timestamp(epoch_us(received_at))::DATE BETWEEN admit_date AND discharge_date
            THEN 'Y' ELSE 'N' END AS interim_yn
FROM claims
