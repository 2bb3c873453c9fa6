"""Warehouse hand-off: export demand as CSV, validate it strictly and load it into a typed table."""
