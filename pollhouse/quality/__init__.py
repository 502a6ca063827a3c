"""Validation, coercion and profiling of records, tables and declared schemas."""
