"""Origin-destination network of trips between tracts."""
