"""Batch jobs that build and maintain a persisted warehouse, and the refresh job that orchestrates them."""
