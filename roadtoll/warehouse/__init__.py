"""The star schema: staging, dimensions, facts and storage."""
