"""Models trained on historical visits."""
