"""Helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, struct, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it in a loop."""
    return transform(array(value), func)[0]


def make_struct(**fields: Column | float) -> Column:
    """Build a struct column with one field per keyword argument."""
    return struct(*(lit(value).alias(name) for name, value in fields.items()))
