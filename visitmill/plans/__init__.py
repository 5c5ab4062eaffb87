"""Built-in queries, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the Parquet tables described in :mod:`visitmill.sources.dataset`. Queries that
run a job use a new directory under ``spark.checkpoint.dir`` and return the job's output.
The corresponding ``*_sql`` modules provide equivalent DuckDB queries as a reference for the tests.
:mod:`visitmill.plans.catalog` lists all queries by name.
"""
