"""Batch jobs.

Every job is a function ``job(spark, data_dir, ...)`` that reads its input tables from ``data_dir`` and
returns a DataFrame. Jobs that write output also take ``out_dir``, which defaults to a new directory
under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB reference queries for the tests.
"""
