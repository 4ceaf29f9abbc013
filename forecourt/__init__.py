"""Forecourt: load, deduplicate, grade and publish classified car ads on Spark."""

__version__ = "0.1.0"
