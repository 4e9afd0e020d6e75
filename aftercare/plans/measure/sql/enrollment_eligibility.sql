SELECT * FROM $enrollment_count WHERE enrollment_count >= 13
