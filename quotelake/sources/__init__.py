"""Data sources and sinks: Parquet tables, CSV directories and the JDBC warehouse."""
