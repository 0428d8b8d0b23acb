"""Data sources and sinks: raw files, the landing zone and lakehouse tables."""
