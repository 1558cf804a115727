"""Runnable jobs.

Each job takes a SparkSession and the input data directory, and returns its main result. Jobs that
also write tables or models take an ``output_dir``. Each job module has a companion ``*_sql``
module with equivalent DuckDB queries for the results that can be expressed in SQL.
"""
