"""Readers and writers for station files, CSV snapshots, Parquet tables, databases and model directories."""
