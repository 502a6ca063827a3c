"""Data sinks: Parquet tables with atomic writes, and JSON Lines exports."""
