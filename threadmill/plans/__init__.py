"""Runnable jobs.

Every public function in these modules takes a Spark session and the directory containing the input
tables, and returns its result as a DataFrame. Jobs that write output also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules contain equivalent DuckDB queries that the tests use as a reference.
"""
