"""Warehouse jobs and reports.

A job is a function ``(spark, source, ...) -> DataFrame``, where ``source`` is a directory of tables. Jobs that write
also take a ``target`` directory; without one, they do a dry run in scratch space and leave ``source`` unchanged.

Each ``sql`` directory holds DuckDB reference queries for the jobs in its package. The tests compare their results.
"""
