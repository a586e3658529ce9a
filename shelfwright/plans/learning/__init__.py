"""Models trained on the question index."""
