"""Parquet, CSV and JSON readers and writers for the service's tables."""
