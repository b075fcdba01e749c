"""Spark pipelines for card transactions: CSV and Kafka to features, fraud scores and aggregates."""

__version__ = "0.1.0"
