"""Batch jobs, grouped by domain.

Each job is a transformation from DataFrames to a DataFrame, paired with a ``(spark, data_dir)``
entry point that runs it on the tables in a directory.
"""
