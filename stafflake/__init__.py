"""Workforce analytics on PySpark: from raw HR exports to a published employee fact table."""

__version__ = "0.1.0"
