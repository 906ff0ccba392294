"""Load plans that compose operators into jobs to validate extracts and commit tables."""
