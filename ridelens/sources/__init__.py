"""Input table readers and result writers. Nothing in this package overwrites or deletes data."""
