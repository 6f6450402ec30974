"""Sessions, engagement reports and visitor analytics for web access logs, on Spark."""

__version__ = "0.1.0"
