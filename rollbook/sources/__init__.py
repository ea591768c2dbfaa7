"""Data sources: stored tables, the student information system's REST API, CSV exports and saved pages."""
