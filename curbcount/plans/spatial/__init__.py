"""Spatial demand analysis: assigning pickups to tracts and comparing adjacent tracts."""
