"""Schema definitions, data sources and sinks for the jobs."""
