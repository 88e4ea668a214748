"""Spark ML models that support the reports and the account policy."""
