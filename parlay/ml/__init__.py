"""Model preparation, MLlib training, scoring and metrics on grammar tables."""
