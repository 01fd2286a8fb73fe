"""Batch jobs, organized into one package per subject area.

In each package, ``jobs`` contains the entry points, which read a data folder and write results, and
``duckdb_sql`` provides reference SQL implementations for the tests. The other modules contain the
logic as DataFrame transformations.
"""
