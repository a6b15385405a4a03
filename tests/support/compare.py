"""Helpers for comparing Spark results with DuckDB results and plain Python rows."""

from datetime import datetime
from math import isclose
from pathlib import Path

import duckdb

from tests.support.awkward import SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def _order(row: tuple) -> list:
    return [(value is not None, value) for value in row if not isinstance(value, float)]


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def collect_sorted_rows(df, *columns) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_order)


def values(df, column) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted((tuple(map(_strip_timezone, row)) for row in rows), key=_order)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            a == b
            or (
                isinstance(a, float)
                and b is not None
                and isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            )
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


class SnapshotCheck:
    """Query the same snapshot with Spark and DuckDB and compare the results."""

    def __init__(self, spark, path: Path, tables=tuple(SCHEMAS)):
        self.spark, self.path = spark, str(path)
        self._duckdb = duckdb.connect()
        for table in tables:
            self._duckdb.read_parquet(f"{path}/{table}.parquet").create_view(table)

    def run(self, query):
        return query(self.spark, self.path)

    def sql(self, statement: str) -> list[tuple]:
        return self._duckdb.sql(statement).fetchall()

    def assert_matches(self, query, statement: str) -> None:
        """Assert that the Spark query and DuckDB statement return the same columns, types and rows."""
        actual = self.run(query)
        expected = self._duckdb.sql(statement)
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert actual.dtypes == list(
            zip(expected.columns, expected_types)
        ), f"{actual.dtypes}, {expected.description}"
        assert_same_rows(collect_sorted_rows(actual), expected.fetchall())
