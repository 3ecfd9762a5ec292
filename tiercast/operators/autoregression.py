"""Per-series autoregressive forecasts and stationarity tests."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, get, size

from tiercast.functions.dates import WEEK_END_DAY, explode_horizons, get_forecast_week
from tiercast.functions.numeric import array_mean, clip_negative
from tiercast.kernels.autoregression import dickey_fuller, recursive_forecast
from tiercast.operators.dense import values_up_to
from tiercast.operators.series import map_series, pack_series


def stationarity(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run the augmented Dickey-Fuller test on each series. A small ``p_value`` is evidence against a unit root.

    Results are null for series that are too short, constant, or perfectly fitted by their own lags.
    """
    packed = pack_series(series, keys).withColumn("n", size("y").cast("bigint"))
    return map_series(
        packed,
        dickey_fuller,
        ["y"],
        "used_lag int, adf_stat double, p_value double",
        keep=[*keys, "n"],
    )


def forecast_recursively(
    dense: DataFrame,
    keys: Sequence[str],
    origin: date,
    lags: int,
    horizon: int,
    week_end: str = WEEK_END_DAY,
) -> DataFrame:
    """Forecast each dense series recursively with a one-step AR model, or with its mean if ``fitted`` is false."""
    history = dense.select(*keys, values_up_to(origin).alias("y"))
    forecasts = map_series(
        history.withColumn("mean_y", array_mean(col("y"))),
        lambda y: (recursive_forecast(y, lags, horizon),),
        inputs=["y"],
        returns="path array<double>",
        keep=[*keys, "mean_y"],
    )
    step = col("horizon")
    return forecasts.withColumn("horizon", explode_horizons(horizon)).select(
        *keys,
        step,
        get_forecast_week(origin, step, week_end).alias("ds"),
        col("path").isNotNull().alias("fitted"),
        clip_negative(coalesce(get("path", step - 1), "mean_y")).alias("yhat"),
    )
