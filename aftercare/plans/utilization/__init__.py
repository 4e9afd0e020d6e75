"""Enrollment and utilization analytics: coverage spans, episodes, census, readmissions and volumes."""
