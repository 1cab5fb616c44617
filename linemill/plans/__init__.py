"""Analyses, organized into one package per data domain.

Each module defines DataFrame transformations, followed by report entry points that take
``(spark, data_dir)`` and apply them to a directory of line tables. Each package's ``sql`` module
provides equivalent DuckDB queries, which the tests use to validate the reports.
"""
