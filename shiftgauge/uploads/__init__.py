"""Validate and parse uploaded CSV files, which arrive as one table row per file."""
