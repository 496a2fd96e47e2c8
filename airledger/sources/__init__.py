"""Readers and writers: Parquet tables, logged API pages, CSV and JSON extracts."""
