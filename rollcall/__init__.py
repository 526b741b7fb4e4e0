"""Load, profile, model and audit day-care subsidy claims on Apache Spark."""

__version__ = "0.1.0"
