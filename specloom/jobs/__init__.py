"""Batch entry points. Each takes a SparkSession and a data directory, and returns a DataFrame.

Jobs that write output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules define equivalent DuckDB queries, which the tests use to verify job results.
"""
