"""Predefined queries over a directory of input tables.

Each is a function of `(spark, data_dir)` that returns a DataFrame. Queries that need materialized layers build them
in a new lake under `spark.checkpoint.dir` and read their results back from there. The `*_sql` module next to each
query module holds the equivalent DuckDB SQL, which the tests use as a reference.
"""
