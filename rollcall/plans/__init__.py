"""Batch jobs, grouped by pipeline stage."""
