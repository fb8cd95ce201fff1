"""Reports and exploratory analysis on the silver and gold tables."""
