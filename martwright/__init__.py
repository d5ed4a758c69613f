"""Martwright builds a dimensional warehouse from messy raw marketplace data using Spark."""

__version__ = "0.1.0"
