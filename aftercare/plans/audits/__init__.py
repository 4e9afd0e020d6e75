"""Data quality audits for input issues that would otherwise silently affect the measure."""
