"""Data sources and sinks: input tables, CSV landing folders and stored tables."""
