"""Predefined queries over a data directory: each takes `(spark, data_dir)` and returns a DataFrame.

A query that runs a job writes to a new directory in the shared workspace and returns the job's
output. Most queries have an equivalent DuckDB SQL reference query, which the tests compare against.
"""
