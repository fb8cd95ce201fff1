"""Incremental bronze, silver and gold tables of health statistics on Apache Spark."""
