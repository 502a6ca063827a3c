"""Continuous loads and alerts with Structured Streaming."""
