"""Helpers for checking jobs against check SQL run by DuckDB over the same tables."""
