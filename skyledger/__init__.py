"""Spark jobs for airline operations data: traffic filings, on-time records, weather and aircraft positions."""

__version__ = "0.1.0"
