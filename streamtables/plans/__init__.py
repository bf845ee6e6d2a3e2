"""Job definitions, with one package per domain.

In each package, `queries` runs the jobs on a directory of named tables, and `expected_sql` provides
independent DuckDB SQL reference queries for the tests.
"""
