"""Data sources: Parquet datasets, inline rows, the order feed and export files."""
