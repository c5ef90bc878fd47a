"""Readers and writers: Parquet tables, text, delimited files, JSON lines, logs and live feeds."""
