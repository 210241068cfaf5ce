"""Readers and writers for tables, CSV files, JSON bodies and published snapshots."""
