"""Numeric feeds: ratings, clicks, payroll, pairs and serials."""
