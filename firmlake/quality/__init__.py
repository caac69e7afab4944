"""Data quality checks for corrupt input and silent data loss during a refresh, plus a cleaned company table."""
