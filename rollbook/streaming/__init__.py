"""Streaming jobs that incrementally update tables from API replies and export files."""
