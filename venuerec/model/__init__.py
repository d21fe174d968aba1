"""Collaborative filtering: training, evaluating and serving the factor model."""
