"""Feature selection, engineering and encoding for the rating models."""
