"""Predefined queries over a directory of input tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output use a new
directory under ``spark.checkpoint.dir`` and return the data read back from it. Each module has a
``*_sql`` counterpart with reference queries in DuckDB SQL, which the tests compare results against.
"""
