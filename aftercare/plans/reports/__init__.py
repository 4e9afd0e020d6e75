"""Reports on the measure's cases: rates over time and by facility, and lists for case review."""
