"""Predefined jobs that run on a directory of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Inputs are never modified: all writes
go to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB
SQL, which the tests use as a reference for the jobs' results.
"""
