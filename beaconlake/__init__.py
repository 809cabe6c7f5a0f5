"""Collect, export and report on multi-tenant web events with PySpark."""

__version__ = "0.1.0"
