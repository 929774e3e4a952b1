"""Readers and writers: Parquet tables, text CSV dumps, JDBC queries and run-stamped outputs."""
