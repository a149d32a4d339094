"""Compute ancestor paths for large, changing hierarchies with Spark."""

__version__ = "0.1.0"
