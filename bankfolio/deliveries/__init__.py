"""Validation and ingestion of delivered CSV files, each with its own header."""
