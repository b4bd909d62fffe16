"""Predefined queries over a data folder that holds the input tables as `<name>.parquet`.

Each query takes a SparkSession and the folder path and returns a DataFrame. Queries that run a job write to a new
folder under `spark.checkpoint.dir`; to customise paths and settings, call the job in `piptide.plans` directly. The
`*_sql` modules define equivalent DuckDB SQL queries, which the tests use as a reference.
"""
