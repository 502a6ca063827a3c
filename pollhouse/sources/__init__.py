"""Data sources: stored tables, landed responses, staged records and raw files."""
