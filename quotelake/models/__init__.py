"""Models trained on the minute-level fact data."""
