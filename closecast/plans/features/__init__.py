"""Jobs that recompute saved features and maintain the model table."""
