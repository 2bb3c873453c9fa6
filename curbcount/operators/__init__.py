"""Generic DataFrame algorithms not built into Spark, with no taxi- or census-specific logic."""
