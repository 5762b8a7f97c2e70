"""Analyses and audits of reports and archived erasure records.

Unless a query states otherwise, redelivered reports and reloaded archive rows are deduplicated.
Strings are compared exactly, nulls form their own group, and rows with a missing or unparseable
value are excluded from analyses that depend on that value.
"""
