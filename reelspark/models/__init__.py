"""Models trained on views and reviews."""
