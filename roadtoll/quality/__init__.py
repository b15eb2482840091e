"""Data quality: profiling, validity checks, key integrity and reconciliation."""
