-- Per index stay, the member's distinct SNF, rehab and adverse admit dates: in the risk window and ever.
WITH starts AS (
    SELECT member_id, stay_type, admit_date, bool_or(discharge_status IN ('07', '20')) AS adverse
    FROM $inpatient_stays GROUP BY ALL
), pairs AS (
    SELECT i.line_id, s.stay_type, s.adverse, s.admit_date - i.discharge_date BETWEEN 0 AND 30 AS in_window
    FROM $transferred_stays i JOIN starts s USING (member_id)
)
SELECT line_id,
       count(*) FILTER (stay_type = 'SNF' AND in_window) AS snf_in_window,
       count(*) FILTER (stay_type = 'SNF') AS snf_ever,
       count(*) FILTER (stay_type = 'IP_Rehab' AND in_window) AS rehab_in_window,
       count(*) FILTER (stay_type = 'IP_Rehab') AS rehab_ever,
       count(*) FILTER (stay_type = 'SNF' AND adverse AND in_window) AS adverse_in_window,
       count(*) FILTER (stay_type = 'SNF' AND adverse) AS adverse_ever
FROM pairs GROUP BY line_id
