"""Profiling and data quality checks to run on the landing tables before analysis."""
