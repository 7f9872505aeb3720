"""Ready-to-run queries over a directory of input tables.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write tables use
a new directory under ``spark.checkpoint.dir``. Each module has a companion ``*_sql`` module with equivalent
DuckDB SQL, which serves as an independent reference implementation for tests.
"""
