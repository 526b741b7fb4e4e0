"""Data sources for jobs: the landing tables and the staged CSV files they are loaded from."""
