"""DataFrame operators: cleaning, encoding, models, head, metrics, sketches, result tables."""
