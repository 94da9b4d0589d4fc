"""Batch jobs.

Every job takes a SparkSession and the directory of input tables, and returns a DataFrame.
Jobs that write output also take an ``output_dir``. Without one, they write to a scratch
directory that lasts for the lifetime of the session.

A job module's companion ``*_sql`` module contains equivalent DuckDB queries, which the tests
use as an independent reference implementation.
"""
