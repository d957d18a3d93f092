"""Machine learning models that derive tags and weights from data rather than manual rules."""
