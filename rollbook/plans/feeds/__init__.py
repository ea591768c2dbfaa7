"""CSV feeds consumed by a roster sync service."""
