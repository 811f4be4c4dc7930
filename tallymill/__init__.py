"""Spark jobs for e-commerce usage and revenue reporting."""

__version__ = "0.1.0"
