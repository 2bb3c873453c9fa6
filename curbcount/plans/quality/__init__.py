"""Data quality: source profiling, rejected records and reconciliation."""
