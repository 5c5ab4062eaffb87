"""Helpers for collecting results as tuples and comparing them as multisets, ignoring row order."""

from collections.abc import Iterable
from datetime import UTC, datetime
from math import isclose
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.builders import TABLE_SCHEMAS


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows sorted with nulls first, converting timezone-aware timestamps to naive UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return _sort_rows(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )


def read_report_lines(report_dir: Path) -> list[str]:
    """Return a CSV report's header, then its records in part file name order. All parts must share the header."""
    parts = [
        part.read_text(encoding="utf-8").splitlines()
        for part in sorted(report_dir.glob("*.csv"))
    ]
    (header,) = {lines[0] for lines in parts}
    return [header, *[line for lines in parts for line in lines[1:]]]


def list_visible_files(directory: Path) -> list[str]:
    """List the entry names in a directory, excluding the local file system's checksum files."""
    return sorted(path.name for path in directory.iterdir() if path.suffix != ".crc")


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).iterdir():
            if path.stem in TABLE_SCHEMAS:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        relation = connection.sql(sql)
        return list(relation.columns), _sort_rows(relation.fetchall())


def _is_close(actual, expected) -> bool:
    return actual == expected or (
        isinstance(actual, float)
        and expected is not None
        and isclose(actual, expected, abs_tol=1e-12)
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, tolerating floating-point error caused by summation order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert all(
                _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
            ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"
