"""Helpers for comparing Spark results with expected rows, ignoring row order."""

import math
from pathlib import Path

import duckdb

from coldcount.queries.statements import load_statement
from coldcount.sources.tables import INPUT_SCHEMAS


def connect(data_dir):
    """Return a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table)
    return connection


def rows_of(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting only `columns`."""
    return in_order((df.select(*columns) if columns else df).collect())


def in_order(rows):
    """Return rows as sorted tuples, nulls last. Doubles only break ties, as they may be inexact."""

    def sort_key(row):
        exact = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return exact, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that rows match in any order, including duplicate counts and value types."""
    actual = in_order(actual)
    expected = in_order(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, connection, statement_name):
    """Assert that `df` matches the named SQL statement's columns and rows, and return the rows."""
    result = connection.execute(load_statement(statement_name))
    assert df.columns == [column[0] for column in result.description]
    rows = df.collect()
    assert_same_rows(rows, result.fetchall())
    return rows
