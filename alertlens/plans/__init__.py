"""Named queries over a table folder.

Each query is a function ``(spark, root) -> DataFrame`` where ``root`` is a
folder holding the input tables as ``<name>.parquet``. Beside each query sits
a DuckDB SQL statement (``<NAME>_SQL``) stating what it returns over the same
tables registered as views; the tests compare the two.
"""
