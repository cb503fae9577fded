"""Batch jobs and reports.

Jobs take a ``Store`` and modify it; reports take DataFrames. Each module ends with its predefined queries, which
take ``(spark, data_dir)``, treat that directory as read-only, and return a single DataFrame. Where a query can be
expressed in plain SQL, the matching ``*_sql`` module provides a DuckDB reference query for the tests.
"""
