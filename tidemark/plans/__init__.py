"""Predefined jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

The data directory contains the input tables as ``<table>.parquet``. Jobs write output only under their
``out_dir``: reuse it to resume or extend an earlier run, or omit it to use a new directory under
``spark.checkpoint.dir``.

Each module has a matching ``*_sql`` module with DuckDB reference queries that the tests compare results against.
"""
