"""Generic, skew-tolerant DataFrame operators with no claims-specific logic."""
