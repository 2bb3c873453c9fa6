"""Batch job that turns raw trips and census data into clean layers and the monthly demand table."""
