SELECT c.member_id, c.case_id, f.line_id AS index_line_id, f.discharge_date AS index_discharge_date, c.facility_id,
       snfrm_numer_yn, snfrm_denom_yn
FROM claims c
JOIN $measure_flags f ON f.member_id = c.member_id AND c.admit_date BETWEEN f.discharge_date AND f.discharge_date + 1
WHERE c.service_line = 'I31' AND c.case_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY c.member_id, c.case_id ORDER BY snfrm_denom_yn DESC, snfrm_numer_yn DESC, f.line_id, c.line_id
) = 1
