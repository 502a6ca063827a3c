"""Load polled JSON API snapshots into tables, validate them and build reports with Spark."""

__version__ = "0.1.0"
