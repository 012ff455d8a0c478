"""Feature preprocessing, estimators, model bundles and the model registry."""
