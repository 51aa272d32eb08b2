"""Readers and writers: bar tables, CSV export lines and Parquet datasets."""
