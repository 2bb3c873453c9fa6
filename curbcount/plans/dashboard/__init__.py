"""Source tables for the charts: nine views of the demand table, their trend lines and the dashboard."""
