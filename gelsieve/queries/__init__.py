"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries run the operators and jobs on the folder's tables with default settings. Jobs write to a
scratch directory scoped to the Spark application, and models are fitted with their quick presets.
Queries that fit models also accept ``settings``, and those with reusable artifacts accept ``output``.
Where a query can be expressed in plain SQL, an adjacent ``*_SQL`` constant holds the DuckDB
reference query, and the tests compare the two results.
"""
