"""Readers and writers: Parquet tables, the wide CSV export, JDBC, JSON and XML."""
