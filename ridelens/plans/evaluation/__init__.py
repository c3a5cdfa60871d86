"""Model evaluation from logged scores. All logged rows are counted, including duplicates."""
