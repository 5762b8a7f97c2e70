"""Readers that load stored reports, API responses, exports and configuration into DataFrames."""
