"""Data ingestion: strict loading of CSV deliveries and folders, and validation of claim lines before a run."""
