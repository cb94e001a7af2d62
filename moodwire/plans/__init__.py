"""Predefined queries over a capture, each a function of ``(spark, data_dir)``.

Each query applies the library's operators and jobs to a capture's tables; see ``sources.capture``.
Queries that can be expressed in SQL have an independent DuckDB reference query named
``<NAME>_SQL``, and the tests check that both return the same result.
"""
