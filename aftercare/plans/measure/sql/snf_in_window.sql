SELECT line_id, snf_in_window, snf_ever FROM $admission_counts
