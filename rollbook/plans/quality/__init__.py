"""Data quality checks that catch problems in student information system data before they affect a feed or mailing."""
