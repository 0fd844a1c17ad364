"""Batch jobs and reports. Each query is a function that takes a SparkSession and the input data directory."""
