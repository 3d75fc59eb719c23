"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The directory contains the tables in ``sources.tables.TABLES`` and a model registry, and is treated as read-only.
Queries that write data, such as quarantined records, models or streaming output, use a new directory under
``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB queries wherever SQL can express them, and the tests
compare the two.
"""
