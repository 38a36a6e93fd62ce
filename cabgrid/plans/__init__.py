"""Predefined jobs that run against a data directory.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that write tables also take an
`output` directory, which defaults to a new one under the session's shared directory. Each
`NAME_sql` module holds DuckDB reference queries for the jobs in `NAME`, which the tests use to
verify their results.
"""
