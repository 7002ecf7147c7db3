"""Models trained on historical trip data."""
