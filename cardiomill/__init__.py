"""Spark jobs that turn numeric tables, heart recordings and ultrasound videos into features and predictions."""

__version__ = "0.1.0"
