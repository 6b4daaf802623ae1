"""Predefined jobs that run on a directory of exports.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write data also accept a
``work_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each module has a
companion ``*_sql`` module with equivalent DuckDB queries that the tests use as a reference.
"""
