"""Sketches and samples for queries whose exact results would require shuffling all trips."""
