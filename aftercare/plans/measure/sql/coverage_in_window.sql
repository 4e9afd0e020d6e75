SELECT line_id, elig_month
FROM $transferred_stays i JOIN $enrollment_windows w USING (line_id) JOIN $covered_dates c USING (member_id)
WHERE elig_month BETWEEN window_start AND window_end
