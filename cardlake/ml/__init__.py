"""Fraud models: sampling, training, scoring, evaluation and the registry."""
