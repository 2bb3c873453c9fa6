"""Apply late-arriving and republished trips to the stored trip and demand tables."""
