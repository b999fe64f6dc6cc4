"""Spark jobs for data cleaning, statistics and recommendations on social network activity."""

__version__ = "0.1.0"
