"""Exploratory analysis of rides by rider, time and vehicle."""
