"""Predefined queries over a data folder of Parquet tables.

Each query is a function of `(spark, data_dir)` that composes operators or runs a job with default
settings. Jobs write to a new folder under `spark.checkpoint.dir`. Where a query can be expressed in
plain SQL, an accompanying `<NAME>_SQL` constant holds the DuckDB equivalent, which the tests use as
the reference for its results.
"""
