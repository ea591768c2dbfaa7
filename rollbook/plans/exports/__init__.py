"""General-purpose tools for profiling, merging and querying CSV exports."""
