"""Compare results as multisets of rows."""

from __future__ import annotations

import math
from collections.abc import Iterable

import duckdb

from afluente.queries.tables import SCHEMAS


def _normalize_value(value: object) -> object:
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def _sort_key(value: object) -> tuple:
    if isinstance(value, tuple):
        return (2, tuple(map(_sort_key, value)))
    return (
        (0, 0)
        if value is None
        else (1, float(f"{value:.8g}") if isinstance(value, float) else value)
    )


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(actual: Iterable, expected: Iterable) -> None:
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row!r:.600}, expected {expected_row!r:.600}"
    assert len(actual) == len(expected)


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()
