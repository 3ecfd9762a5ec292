"""Batch jobs that apply operators to the input tables.

Every job is a function that takes ``(spark, data_dir, settings)`` and returns a DataFrame. Jobs that write
results also take ``out_dir``; without it they write to a new directory under ``spark.checkpoint.dir``.
A job module's companion ``*_sql`` module defines equivalent DuckDB reference queries for the tests.
"""
