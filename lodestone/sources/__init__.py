"""Readers and writers: Parquet, CSV, catalog tables, SQL views, JDBC."""
