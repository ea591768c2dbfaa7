"""Transformations shared by feeds and reports: eligibility filters, and family and school attributes."""
