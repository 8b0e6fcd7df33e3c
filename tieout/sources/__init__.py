"""I/O for CSV folders, Parquet tables and the shared scratch folder."""
