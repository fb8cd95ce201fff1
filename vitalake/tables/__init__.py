"""Parquet tables that support reads during writes, and their catalog entries."""
