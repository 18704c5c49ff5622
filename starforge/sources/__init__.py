"""Readers and writers for Parquet and CSV folders, SQL databases and the REST endpoint."""
