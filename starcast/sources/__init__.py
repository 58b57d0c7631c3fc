"""Readers for the raw tables and the CSV/Parquet sinks."""
