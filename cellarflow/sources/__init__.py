"""Data I/O: schemas, CSV files, Parquet tables and versioned tables."""
