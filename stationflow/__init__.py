"""Bike-share station snapshots turned into analysis-ready Spark tables."""

__version__ = "0.1.0"
