"""Readers and writers for input tables, Parquet, CSV, catalog tables and intermediate results."""
