"""Batch analyses and jobs, one module per topic.

Most come in two forms: a DataFrame transformation that works on hits from any source, and a query
function that takes ``(spark, data_dir)`` and applies it to the tables in a data directory. Each
``*_sql`` module holds equivalent DuckDB SQL queries, which the tests use as a reference.
"""
