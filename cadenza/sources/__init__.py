"""Readers and writers: raw extract tables, CSV landing folders, the Parquet
lake, catalog tables and views."""
