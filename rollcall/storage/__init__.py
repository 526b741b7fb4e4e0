"""Storage layer: versioned Parquet tables for job outputs and shared scratch space for intermediate results."""
