"""Predefined queries: each takes a SparkSession and a directory of input tables and returns a DataFrame.

They wire the library's jobs and reports to the tables of :mod:`offerlake.sources.tables`. Queries that
need a lake, a model or a streaming checkpoint create a new one in the shared checkpoint directory.
"""
