"""Ingestion of source CSV files and free-form population reports into typed tables."""
