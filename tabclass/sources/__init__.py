"""Table sources: Parquet tables, CSV files and landed CSV lines, lookups and requests."""
