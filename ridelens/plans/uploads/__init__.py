"""Ingestion jobs for uploaded CSV files."""
