"""Audit jobs that detect claims exceeding licensed capacity and assess the confidence of each finding."""
