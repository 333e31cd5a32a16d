"""Batch jobs.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that publish output
also take ``to``, a ``Destination``, and finish publishing before they return.
"""
