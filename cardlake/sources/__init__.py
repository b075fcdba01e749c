"""Data sources and sinks: CSV files, topics, tables and scratch space."""
