"""Storage for job output: CSV sheets and feeds, notices, persisted tables and intermediate results.

Nothing here clears a caller-supplied directory. Output is either written to a new subdirectory or replaces a
single file by renaming a fully written file over it, so an interrupted job never corrupts earlier output.
"""
