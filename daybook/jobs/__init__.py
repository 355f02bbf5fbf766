"""Predefined banking jobs. Each takes a Spark session and the input table directory, and returns a DataFrame.

Jobs write their output to a new directory under ``spark.checkpoint.dir``. Each module has a companion
``*_sql`` module with equivalent DuckDB queries, which the tests use to verify the results.
"""
