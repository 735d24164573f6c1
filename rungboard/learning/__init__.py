"""Feature engineering, training sets and model training."""
