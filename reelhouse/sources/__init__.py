"""Readers and writers: CSV exports, the Parquet warehouse store and JDBC databases."""
