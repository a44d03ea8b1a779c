"""Predefined jobs that run on a directory of captured tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; other options are keyword-only. Jobs that write data
use ``output``, or a new directory under ``spark.checkpoint.dir``. Each module has a matching ``_sql`` module with
DuckDB reference queries, which the tests use to verify the results.
"""
