"""Data I/O: declared schemas, Bronze files, the ticketing database and Parquet tables."""
