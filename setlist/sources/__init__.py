"""Readers and writers: landed responses, CSV entity files, Parquet stores, JDBC, fetching."""
