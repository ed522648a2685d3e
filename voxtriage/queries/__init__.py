"""Predefined queries over a data directory that stores the study's tables as ``<name>.parquet``.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that run a job use a new
workspace under the cluster's shared directory, so they never modify the data directory or each other's results. The
``*_sql`` modules contain equivalent DuckDB SQL, which the tests use as reference implementations.
"""
