"""Downcast numeric columns to the smallest types that fit their value ranges before writing."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

_INTEGER_LIMITS = {
    "tinyint": np.iinfo("i1"),
    "smallint": np.iinfo("i2"),
    "int": np.iinfo("i4"),
    "bigint": np.iinfo("i8"),
}
_FLOAT_LIMITS = {"float": np.finfo("f4"), "double": np.finfo("f8")}


class ColumnRange(NamedTuple):
    column: str
    low: float | None
    high: float | None
    narrow_type: str


def compute_numeric_ranges(df: DataFrame) -> list[ColumnRange]:
    """Compute each numeric column's min and max in one pass, with the narrowest type that strictly contains them."""
    numeric_types = {
        name: data_type
        for name, data_type in df.dtypes
        if data_type in _INTEGER_LIMITS | _FLOAT_LIMITS
    }
    if not numeric_types:
        return []
    bounds = df.agg(
        *(struct(F.min(name), F.max(name)) for name in numeric_types)
    ).first()
    return [
        ColumnRange(name, low, high, _find_narrowest_type(data_type, low, high))
        for (name, data_type), (low, high) in zip(numeric_types.items(), bounds)
    ]


def downcast_columns(df: DataFrame, ranges: Iterable[ColumnRange]) -> DataFrame:
    return df.withColumns(
        {entry.column: col(entry.column).cast(entry.narrow_type) for entry in ranges}
    )


def _find_narrowest_type(data_type: str, low: float | None, high: float | None) -> str:
    if low is None:
        return data_type
    type_limits = _INTEGER_LIMITS if data_type in _INTEGER_LIMITS else _FLOAT_LIMITS
    candidate_types = (
        name
        for name, limits in type_limits.items()
        if float(limits.min) < low and high < float(limits.max)
    )
    return next(candidate_types, list(type_limits)[-1])
