"""Data quality tests, freshness checks and raw table audits."""
