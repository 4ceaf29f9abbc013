"""Readers and writers for Parquet tables, JSON feeds, CSV exports and message sinks."""
