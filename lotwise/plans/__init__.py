"""Batch jobs.

A job takes ``(spark, source)``, where ``source`` is the directory of input tables, and returns its result.
Jobs that write also take ``output``, which defaults to a new directory in the shared checkpoint
location. Modules ending in ``_sql`` contain DuckDB reference queries for the tests to compare against.
"""
