"""Batch pipelines, with one package per domain.

In each package, `jobs` contains the entry points that publish results, `queries` runs every job and
report over a folder of tables, and `sql` provides equivalent DuckDB SQL for the tests. The
other modules implement the logic as DataFrame transformations.
"""
