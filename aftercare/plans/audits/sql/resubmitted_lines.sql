SELECT line_id, first(line_id) OVER alike AS original_line_id, (row_number() OVER alike - 1)::INT AS copy_no,
       (received_on - first(received_on) OVER alike)::INT AS days_later
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE AS received_on FROM claims WHERE member_id IS NOT NULL)
WINDOW alike AS (
    PARTITION BY member_id, case_id, discharge_status, admit_date, discharge_date, snf_transfer_yn, planned_eligible_yn,
                 planned_yn, readmit_potential_yn, readmit_yn, readmit_case_id, admits, principal_dx, service_line, facility_id
    ORDER BY received_at, line_id)
QUALIFY copy_no > 0
