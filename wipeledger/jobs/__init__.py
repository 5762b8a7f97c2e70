"""Batch jobs that load, maintain and export data."""
