"""Jobs that process responses from the student system's REST API."""
