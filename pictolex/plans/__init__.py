"""Predefined queries over a dataset directory; each is a function of ``(spark, data_dir)``.

Queries that write data use a new warehouse in shared scratch space and return the result read back from it.
The ``*_sql`` modules define equivalent DuckDB SQL queries, which the tests use as a reference.
"""
