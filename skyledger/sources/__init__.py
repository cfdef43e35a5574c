"""Readers and writers: the weather service, JSON and CSV files, and the Parquet store."""
