"""Data quality checks for source tables and maintenance of derived tables."""
