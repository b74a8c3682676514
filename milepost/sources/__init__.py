"""Data sources: landed tables, the paginated API, CSV files and relational databases."""
