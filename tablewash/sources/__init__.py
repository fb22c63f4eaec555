"""Data sources: Parquet tables, folders and buckets, and the CSV files they contain."""
