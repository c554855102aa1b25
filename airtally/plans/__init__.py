"""Batch jobs. Each takes a SparkSession and an input source, and returns a DataFrame."""
