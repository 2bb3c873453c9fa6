"""Reports on demand over time and across tracts, counting each tract's population only once."""
