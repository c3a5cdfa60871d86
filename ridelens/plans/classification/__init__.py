"""Random forest classification of rides as high-rated or low-rated."""
