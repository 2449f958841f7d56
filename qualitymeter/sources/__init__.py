"""Readers and writers: CSV, Parquet histories, serving tables and event logs."""
