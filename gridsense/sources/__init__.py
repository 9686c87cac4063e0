"""Readers and writers: Parquet tables, CSV files, and the session catalog."""
