"""Data quality checks that report what the jobs would otherwise silently drop or overwrite."""
