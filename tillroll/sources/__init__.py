"""Raw sources: Parquet raw tables, landed CSV lines and CSV files."""
