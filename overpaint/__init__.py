"""Spark jobs that turn an art catalog into training data, models and grounded answers about hidden paint layers."""

__version__ = "0.1.0"
