"""Helpers to run DuckDB SQL over a data directory and compare the results with Spark's."""

import datetime
import math
from collections import Counter

import duckdb
import pyarrow as pa

from footfall.sources.tables import SCHEMAS


def connect_duckdb(data_dir):
    """Open a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect(config={"temp_directory": ""})
    connection.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def run_sql(data_dir, sql):
    """Run a query in DuckDB and return the result as an Arrow table."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime.datetime) else value


def _sorted_rows(table):
    rows = zip(
        *[map(_strip_timezone, column.to_pylist()) for column in table.columns],
        strict=True,
    )
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return left == right


def _normalize_type(data_type):
    if pa.types.is_timestamp(data_type) or pa.types.is_nested(data_type):
        return data_type.id
    return data_type


def assert_same_table(actual, expected):
    """Assert that column names, types and rows match, ignoring row order."""
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ], f"{actual.schema} is not {expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for got, want in zip(_sorted_rows(actual), _sorted_rows(expected), strict=True):
        assert got == want or all(map(_values_equal, got, want)), f"{got} is not {want}"


def collect_rows(df, *columns):
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))
