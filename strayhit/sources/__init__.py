"""Readers and writers for Parquet tables, text and CSV files, streams and synthetic log lines."""
