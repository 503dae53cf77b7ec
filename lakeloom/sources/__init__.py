"""Readers and writers: files (CSV, JSON, text, Parquet), JSON messages and JDBC."""
