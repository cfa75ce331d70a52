"""MLlib models: class-balancing weights, the boosted severity regressor, classifiers and metrics."""
