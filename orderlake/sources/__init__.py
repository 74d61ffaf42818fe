"""Readers and writers: CSV export files, Parquet, JDBC and the warehouse table."""
