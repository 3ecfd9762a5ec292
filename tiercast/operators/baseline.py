"""Baseline forecasts that need no training, for evaluating reconciliation using only sales data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, lit, reverse, when

from tiercast.functions.dates import DAYS_PER_WEEK
from tiercast.functions.numeric import array_mean
from tiercast.operators.dense import (
    build_dense_series,
    nullify_dates_outside_calendar,
    value_at,
    values_up_to,
)
from tiercast.operators.hierarchy import Hierarchy

LEAF_WEEKS = 8
MIDDLE_WEEKS = 4


def forecast_baseline(
    df: DataFrame,
    calendar: DataFrame,
    hierarchy: Hierarchy,
    origin: date,
    horizon: int,
    season_length: int,
) -> DataFrame:
    """Return ``yhat`` and the dense panel's ``y`` per node and calendar date for ``horizon`` weeks after ``origin``.

    Leaves use the mean of the last ``LEAF_WEEKS``, intermediate nodes the mean of the last ``MIDDLE_WEEKS``, and
    the root a seasonal naive forecast, where available. Using one method for all levels would give forecasts
    that are already coherent. Each method is linear, so it is applied to the leaves and then summed.
    """
    season_days = season_length * DAYS_PER_WEEK

    def is_held_out(ds: Column) -> Column:
        return datediff(ds, lit(origin)).between(1, horizon * DAYS_PER_WEEK)

    def trailing_mean(weeks: int) -> Column:
        return array_mean(F.slice(reverse(values_up_to(origin)), 1, weeks))

    ds = col("ds")
    recent_dates = (
        calendar.filter(ds <= lit(origin)).orderBy(ds.desc()).limit(LEAF_WEEKS)
    )
    required_dates = recent_dates.union(
        calendar.filter(is_held_out(ds) | is_held_out(ds + season_days))
    ).distinct()
    week = col("week")
    leaves = (
        build_dense_series(
            nullify_dates_outside_calendar(df, required_dates),
            hierarchy.keys,
            required_dates,
        )
        .withColumns(
            {"leaf": trailing_mean(LEAF_WEEKS), "middle": trailing_mean(MIDDLE_WEEKS)}
        )
        .withColumn("week", explode(F.filter("ds", is_held_out)))
        .withColumns(
            {"root": value_at(week - season_days), "y": value_at(week), "ds": week}
        )
    )
    nodes = hierarchy.rollup(
        leaves,
        ["ds"],
        *(F.sum(name).alias(name) for name in ("y", "leaf", "middle", "root")),
    )
    yhat = (
        when(hierarchy.is_leaf(), nodes.leaf)
        .when(hierarchy.is_root(), nodes.root)
        .otherwise(nodes.middle)
    )
    return nodes.select(*hierarchy.keys, "ds", yhat.alias("yhat"), "y")
