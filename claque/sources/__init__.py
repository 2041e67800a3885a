"""Readers and writers for datasets, CSV files, published tables and databases."""
