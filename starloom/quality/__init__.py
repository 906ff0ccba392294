"""Data quality checks that diagnose load-blocking errors, and audits of the loaded tables."""
