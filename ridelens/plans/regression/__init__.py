"""Star rating prediction with lasso regression."""
