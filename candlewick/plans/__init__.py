"""Composite jobs built from the operators: the feature job, training, prediction,
monitoring and the half-hourly cycle."""
