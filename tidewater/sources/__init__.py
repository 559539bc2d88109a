"""Readers and writers: Parquet tables, text, CSV, JSON, JDBC, catalog tables and sinks."""
