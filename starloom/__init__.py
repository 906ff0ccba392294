"""Starloom: load CRM extracts into a dimensional warehouse with Spark."""

__version__ = "0.1.0"
