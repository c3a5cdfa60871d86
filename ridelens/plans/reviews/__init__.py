"""Analysis of review text and its relationship to ratings."""
