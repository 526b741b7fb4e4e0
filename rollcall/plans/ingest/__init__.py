"""Ingest staged CSV files into landing tables without losing or duplicating records."""
