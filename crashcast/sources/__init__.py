"""Readers and writers: Parquet tables, CSV folders and CSV export lines."""
