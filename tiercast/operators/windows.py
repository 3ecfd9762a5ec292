"""Window functions over each series. Offsets count rows, not calendar weeks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    lead,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from tiercast.operators.series import date_ordered_window, full_series_window

COMPONENTS = ("trend", "season", "residual")


def changes(previous: Column, current: Column) -> dict[str, Column]:
    """Return the difference ``diff`` and the fractional change ``pct``, which is null when ``previous`` is 0."""
    return {"diff": current - previous, "pct": try_divide(current - previous, previous)}


def with_changes(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``diff`` and ``pct``, the changes in ``y`` from the previous row."""
    with_previous = series.withColumn(
        "_previous", lag("y").over(date_ordered_window(keys))
    )
    return with_previous.withColumns(changes(col("_previous"), col("y"))).drop(
        "_previous"
    )


def with_rolling_stats(
    series: DataFrame, keys: Sequence[str], window_size: int
) -> DataFrame:
    """Add the trailing mean and sample standard deviation over ``window_size`` rows, null until the window is full."""
    trailing_window = date_ordered_window(keys).rowsBetween(1 - window_size, 0)
    is_full_window = count("y").over(trailing_window) == window_size
    return series.withColumns(
        {
            "rolling_mean": when(is_full_window, avg("y").over(trailing_window)),
            "rolling_std": when(is_full_window, stddev_samp("y").over(trailing_window)),
        }
    )


def lead_names(n_leads: int) -> list[str]:
    return [f"lead_{k}" for k in range(1, n_leads + 1)]


def with_leads(series: DataFrame, keys: Sequence[str], n_leads: int) -> DataFrame:
    """Add future values of ``y`` as ``lead_1`` to ``lead_<n_leads>``, null past the end of the series."""
    window = date_ordered_window(keys)
    return series.withColumns(
        {
            name: lead("y", k).over(window)
            for k, name in enumerate(lead_names(n_leads), 1)
        }
    )


def with_seasonal_decomposition(
    series: DataFrame, keys: Sequence[str], period: int
) -> DataFrame:
    """Add the classical additive decomposition into ``trend``, ``season`` and ``residual``.

    The trend is a centred moving average over one period, with half weight on the endpoints if the period
    is even. The seasonal component is the mean detrended value of a row's phase, centred on zero. A series
    shorter than two periods gets nulls. All windows share one shuffle.
    """
    window = date_ordered_window(keys)
    half_period = period // 2
    y = col("y")
    indexed = series.withColumns(
        {
            "_position": row_number().over(window) - 1,
            "_length": count("*").over(full_series_window(keys)),
            "_running": F.sum("y").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    # Compute the moving sum as a difference of cumulative sums, so its cost does not grow with the period.
    endpoint_weight = 1.0 if period % 2 else 0.5
    end_cumsum = lead(col("_running") - (1 - endpoint_weight) * y, half_period).over(
        window
    )
    start_cumsum = lag(col("_running") - endpoint_weight * y, half_period).over(window)
    trend = when(col("_length") >= 2 * period, (end_cumsum - start_cumsum) / period)

    phase_mean = avg(y - col("trend")).over(full_series_window([*keys, "_phase"]))
    mean_of_phases = avg(when(col("_position") < period, col("_phase_mean"))).over(
        Window.partitionBy(*keys)
    )
    return (
        indexed.withColumns({"trend": trend, "_phase": col("_position") % period})
        .withColumn("_phase_mean", phase_mean)
        .withColumn("season", col("_phase_mean") - mean_of_phases)
        .select(
            *series.columns,
            "trend",
            "season",
            (y - col("trend") - col("season")).alias("residual"),
        )
    )
