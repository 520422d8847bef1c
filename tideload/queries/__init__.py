"""Predefined loads and reports over the tables of an extract-and-load service.

Each query takes a SparkSession and a directory of tables stored as `NAME.parquet`, and returns a DataFrame.
Any output is written to a new workspace in the shared directory. Most queries have equivalent reference
SQL (DuckDB dialect), which the tests use to verify their results.
"""
