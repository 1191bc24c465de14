"""Predefined queries over a data folder. Each takes ``(spark, folder)`` and returns a DataFrame.

The folder contains the tables of ``sources.tables``. Queries that write output use a new folder
under ``spark.checkpoint.dir``, and those that train use the quick boosting settings; call the
jobs in ``plans`` and ``streaming`` to choose paths and settings yourself.

For a module ``x``, the companion module ``x_sql`` defines equivalent queries in DuckDB SQL. The
library does not run that SQL; the tests use it as the reference for each query.
"""
