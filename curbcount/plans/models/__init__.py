"""Tract and trip models. Spark aggregates the data; only coefficients are solved on the driver."""
