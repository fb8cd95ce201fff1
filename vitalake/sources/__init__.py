"""Readers for landed files, table directories and exported datasets."""
