"""Monitoring of collector configuration, runs, requests and backups."""
