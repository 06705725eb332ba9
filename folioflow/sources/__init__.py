"""Data sources and sinks: schema definitions, file formats and stored tables."""
