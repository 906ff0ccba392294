"""Data sources and sinks: the CRM API, landing folders, Parquet tables and databases."""
