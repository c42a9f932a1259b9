"""Cleaning and data quality reporting for the untrusted input feeds."""
