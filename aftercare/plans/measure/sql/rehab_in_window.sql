SELECT line_id, rehab_in_window, rehab_ever FROM $admission_counts
