"""Reports for the school office and teachers."""
