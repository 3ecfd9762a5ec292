"""Numeric column expressions and aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    covar_pop,
    least,
    lit,
    rint,
    size,
    stddev_pop,
    try_divide,
    when,
)

CONSTANT_TOLERANCE = 1e-6
_BILLION = 1e9


def clip_negative(value: Column) -> Column:
    """Clip negative values to 0. Unlike ``greatest(value, 0)``, this preserves nulls."""
    return when(value < 0, 0.0).otherwise(value)


def or_zero(value: Column) -> Column:
    return coalesce(value, lit(0))


def stable_sum(value: Column) -> Column:
    """Compute a deterministic sum to nine decimal places, independent of row order and partitioning.

    Rounding error in a regular sum of doubles varies between runs, which is enough to make a constant
    series appear non-constant or to change a tree split. Whole units and billionths are summed separately
    instead: both are integers, which doubles add exactly, at a fraction of the cost of decimal arithmetic.
    """
    units = rint(value)
    billionths = rint((value - units) * _BILLION)
    return (F.sum(units) * _BILLION + F.sum(billionths)) / _BILLION


def total(value: Column) -> Column:
    """Return ``stable_sum``, or 0 if all values are null."""
    return or_zero(stable_sum(value))


def stable_mean(value: Column) -> Column:
    """Return the deterministic mean of the non-null values, or null if there are none."""
    return try_divide(stable_sum(value), count(value))


def pearson(left: Column, right: Column) -> Column:
    """Return Pearson's r over pairwise-complete rows, or null if either column is constant on those rows."""
    left_paired = when(right.isNotNull(), left)
    right_paired = when(left.isNotNull(), right)
    min_range = least(
        F.max(left_paired) - F.min(left_paired),
        F.max(right_paired) - F.min(right_paired),
    )
    # In ANSI mode, the built-in corr raises on a constant column, even inside a conditional.
    r = try_divide(
        covar_pop(left, right), stddev_pop(left_paired) * stddev_pop(right_paired)
    )
    return when(min_range > CONSTANT_TOLERANCE, r)


def array_mean(values: Column) -> Column:
    """Return the mean of an array of non-null values, or null if the array is empty."""
    return try_divide(aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values))
