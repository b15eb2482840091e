"""Streaming jobs that ingest records from watched folders and resume exactly where they stopped."""
