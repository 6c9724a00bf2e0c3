"""Batch jobs.

A job is a function ``(spark, data_dir, ...)`` that returns a DataFrame. Jobs that write tables accept
a ``work`` schema and create a temporary one if none is given. Each job module has a companion
``*_sql`` module with equivalent DuckDB queries, which the tests use to compute expected results.
"""
