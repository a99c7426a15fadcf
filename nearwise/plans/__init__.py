"""End-to-end pipelines over a directory of game tables.

Each plan takes a SparkSession and that directory and returns a DataFrame. Any files it writes go to
a new directory under ``spark.checkpoint.dir``; to keep them, call the underlying job with your own
output path. Each module has a companion ``_sql`` module with brute-force DuckDB queries that the
tests use as reference implementations.
"""
