SELECT line_id, enrollment_count >= 13 AS enrolled FROM $enrollment_count
