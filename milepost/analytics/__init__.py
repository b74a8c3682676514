"""Reports and data quality checks as DataFrame transformations. None modifies a stored table."""
