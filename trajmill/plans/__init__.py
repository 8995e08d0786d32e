"""Named queries, grouped by subject. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the campaign's Parquet tables, and the default :class:`trajmill.settings.Settings` apply.
Queries that also write files put them in a new directory under ``spark.checkpoint.dir``; to override the output
path or other settings, call :mod:`trajmill.jobs` directly.

Where a query can be expressed in SQL, an adjacent ``<query>.sql`` provides an independent DuckDB implementation.
"""
