"""Readers and writers: Parquet tables, CSV, JSON arrays, JSON Lines, landed files."""
