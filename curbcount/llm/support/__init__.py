"""Shared utilities for corpus operators: tables, array expressions and Arrow batches."""
