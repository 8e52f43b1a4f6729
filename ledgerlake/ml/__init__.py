"""Machine learning models trained on the cleaned tables."""
