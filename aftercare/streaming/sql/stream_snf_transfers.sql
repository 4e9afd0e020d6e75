SELECT r.member_id, r.case_id, min(s.line_id) AS sending_line_id,
       make_timestamp(epoch_us(min(greatest(s.received_at, r.received_at))))::DATE AS known_on
FROM claims s JOIN claims r ON r.member_id = s.member_id AND r.admit_date BETWEEN s.discharge_date AND s.discharge_date + 1
WHERE s.snf_transfer_yn = 'Y' AND starts_with(s.service_line, 'I') AND s.service_line NOT IN ('I31', 'I11b', 'I11c')
  AND r.service_line = 'I31' AND r.case_id IS NOT NULL
GROUP BY ALL
