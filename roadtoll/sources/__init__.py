"""Readers and writers for raw tables, Parquet and CSV tables, and text files containing CSV records."""
