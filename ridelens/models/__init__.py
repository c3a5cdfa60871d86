"""Feature encoding and models: lasso, random forest and the review-word classifier."""
