"""Readers and writers: Parquet tables, raw CSV files, ORC stores, JDBC."""
