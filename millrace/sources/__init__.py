"""Readers for Parquet tables, delimited and plain text, zip archives and landing folders."""
