"""Sliding-window metrics, feed audits and market reports for JSON trade feeds, on Spark."""

__version__ = "0.1.0"
