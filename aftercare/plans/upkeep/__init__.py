"""Maintenance of stored tables and results: merges, refreshes, restartable runs, publication and reconciliation."""
