"""Retail sales analytics on PySpark: load, clean, analyse and publish invoice lines."""

__version__ = "0.1.0"
