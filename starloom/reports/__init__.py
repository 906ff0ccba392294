"""Warehouse reports: revenue, market basket analysis and load volumes."""
