"""The measure: 30-day readmissions after a transfer from hospital to a skilled nursing facility (SNF)."""
