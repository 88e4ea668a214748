"""Batch jobs. Each takes a SparkSession and an export or snapshot directory, and returns a DataFrame."""
