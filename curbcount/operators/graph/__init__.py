"""Iterative graph algorithms on an edge DataFrame with ``source`` and ``target`` columns.

Edges are materialized once and reused in place. Each iteration joins one value per node to them,
aggregates by node, and checkpoints the result. This keeps query plans short and limits
recomputation after an executor failure to one iteration.
"""
