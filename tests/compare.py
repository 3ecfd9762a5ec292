"""Helpers for comparing Spark results with DuckDB and with each other."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB against the Parquet tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


@contextmanager
def sql_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance: float = 1e-6
) -> None:
    """Assert rows match in any order. Floats may differ by ``tolerance`` or a relative 1e-9; 0 means exact equality."""
    actual, expected = sorted(actual, key=_order), sorted(expected, key=_order)
    mismatches = [
        (a, b) for a, b in zip(actual, expected) if not _is_close(a, b, tolerance)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, of {len(actual)} against {len(expected)}: {mismatches[:3]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(collect_rows(df), expected)


def _order(row: Sequence) -> tuple:
    labels = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float | list)
    ]
    return labels, [
        (index, round(value, 4))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, list | tuple) and isinstance(b, list | tuple):
        return len(a) == len(b) and all(
            _is_close(x, y, tolerance) for x, y in zip(a, b)
        )
    if isinstance(a, float) and isinstance(b, float) and tolerance:
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=tolerance)
    return a == b and type(a) is type(b)
