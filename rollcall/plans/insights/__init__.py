"""Data sketches, graph analysis and models that help auditors find issues that rule-based checks miss."""
