"""Helpers to compare a Spark result with a DuckDB result over the same tables."""
