"""Driver management reports."""
