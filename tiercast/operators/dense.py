"""Dense panel operations: align every series to a shared calendar and fill gaps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tiercast.functions.numeric import or_zero, stable_mean


def align_to_calendar(
    series: DataFrame, keys: Sequence[str], columns: Sequence[str], calendar: DataFrame
) -> DataFrame:
    """Return one row per series, with ``ds`` and ``columns`` as arrays over all ``calendar`` dates; gaps are null.

    Each input date must be in the calendar or null; a null date only records that the series exists. Missing
    dates are added per series, which avoids building and shuffling a series-by-date cross join.
    """
    observation = when(col("ds").isNotNull(), struct("ds", *columns))
    observed = series.groupBy(*keys).agg(collect_list(observation).alias("observed"))
    all_dates = calendar.agg(collect_set("ds")).scalar()
    with_gaps = observed.withColumn("gaps", array_except(all_dates, col("observed.ds")))
    null_cols = [lit(None).cast("double").alias(name) for name in columns]
    gap_rows = transform("gaps", lambda ds: struct(ds.alias("ds"), *null_cols))
    merged = with_gaps.select(
        *keys, sort_array(concat("observed", gap_rows)).alias("rows")
    )
    return merged.select(
        *keys, *(col("rows").getField(name).alias(name) for name in ("ds", *columns))
    )


def build_dense_series(
    df: DataFrame, keys: Sequence[str], calendar: DataFrame
) -> DataFrame:
    """Build packed series over the full calendar, with arrays ``ds``, ``y`` and ``is_filled``.

    ``y`` is the mean of each date's non-null values, or 0 if there are none, including before the series starts.
    """
    return fill_calendar(
        df.groupBy(*keys, "ds").agg(stable_mean(col("y")).alias("y")), keys, calendar
    )


def fill_calendar(
    weekly: DataFrame, keys: Sequence[str], calendar: DataFrame
) -> DataFrame:
    """Like ``build_dense_series``, but for input that already has one row per series and date."""
    fill_exprs = {"is_filled": transform("y", isnull), "y": transform("y", or_zero)}
    return align_to_calendar(weekly, keys, ["y"], calendar).withColumns(fill_exprs)


def nullify_dates_outside_calendar(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Set dates outside ``calendar`` to null, so those rows combine map-side without dropping their series."""
    calendar_dates = broadcast(calendar.select("ds", col("ds").alias("_listed")))
    return (
        df.join(calendar_dates, "ds", "left")
        .drop("ds")
        .withColumnRenamed("_listed", "ds")
    )


def unpack_dense(dense: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the output of ``build_dense_series`` into one row per series and date."""
    return dense.select(*keys, inline(arrays_zip("ds", "y", "is_filled")))


def values_up_to(origin: Column | date) -> Column:
    """Return the slice of a packed ``y`` up to and including ``origin``."""
    return F.slice("y", 1, size(F.filter("ds", lambda ds: ds <= lit(origin))))


def value_at(ds: Column) -> Column:
    """Return the element of a packed ``y`` at date ``ds``, or null if the series has no such date."""
    return get("y", array_position("ds", ds).cast("int") - 1)


def split_name(origin: date, validation_end: date) -> Column:
    """Return 'train' for dates through ``origin``, 'valid' for later dates before ``validation_end``, else null."""
    ds = col("ds")
    return (
        when(ds <= lit(origin), "train")
        .when(ds < lit(validation_end), "valid")
        .alias("split_name")
    )
