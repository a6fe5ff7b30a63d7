"""Predefined queries. Each takes a session and a directory of ``<table>.parquet`` tables and returns a DataFrame.

The ``*_SQL`` constant next to a query is its DuckDB SQL equivalent, and the tests compare their results.
Queries write any tables to a scratch directory; call the jobs in :mod:`millrace.plans` to choose the output path.
"""
