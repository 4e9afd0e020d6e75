WITH checked AS (
    SELECT line_id,
           list_filter([
               CASE WHEN known.member_id IS NULL THEN 'unknown_member' END,
               CASE WHEN admit_date IS NULL OR discharge_date IS NULL THEN 'missing_date' END,
               CASE WHEN discharge_date < admit_date THEN 'reversed_dates' END,
               CASE WHEN service_line IS NULL OR service_line = '' THEN 'missing_service_line' END,
               CASE WHEN starts_with(service_line, 'I') AND case_id IS NULL THEN 'missing_case' END,
               CASE WHEN (snf_transfer_yn IN ('Y', 'N') AND planned_eligible_yn IN ('Y', 'N') AND planned_yn IN ('Y', 'N')
                          AND readmit_potential_yn IN ('Y', 'N') AND readmit_yn IN ('Y', 'N')) IS NOT TRUE THEN 'bad_flag' END,
               CASE WHEN NOT regexp_full_match(discharge_status, '[0-9][0-9]') THEN 'bad_status' END
           ], lambda reason: reason IS NOT NULL) AS reasons
    FROM claims LEFT JOIN (SELECT DISTINCT member_id FROM members) known ON known.member_id = claims.member_id
)
SELECT * FROM checked WHERE len(reasons) > 0
