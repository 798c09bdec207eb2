"""Tillhouse: a retail sales warehouse on PySpark, from extracts to reports and forecasts."""

__version__ = "0.1.0"
