"""Batch jobs.

Each job takes a SparkSession and the source table directory and returns a DataFrame. Jobs that
publish also take an output directory and return the published data.
"""
