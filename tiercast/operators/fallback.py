"""Rule-based fallback forecasts for series that cannot be modelled."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, reverse, size, struct, when

from tiercast.functions.dates import (
    WEEK_END_DAY,
    explode_horizons,
    get_forecast_week,
    weeks_between,
)
from tiercast.functions.numeric import array_mean
from tiercast.operators.dense import value_at, values_up_to
from tiercast.operators.series import pack_series

MODEL_RULE = "model"

MAX_IDLE_WEEKS = 8
MIN_ROWS = 5
MAX_MISSING_WEEKS = 4


def is_stale(last_ds: Column, origin: Column) -> Column:
    """Check whether a series has had no observations for long enough to be considered discontinued."""
    return weeks_between(last_ds, origin) > MAX_IDLE_WEEKS


def apply_fallback_rules(
    series: DataFrame,
    keys: Sequence[str],
    origin: date,
    horizon: int,
    week_end: str = WEEK_END_DAY,
) -> DataFrame:
    """Return the first matching ``rule_name`` and its ``yhat`` for each series and horizon.

    Rules are evaluated on the ``n`` rows up to ``origin``. A series that matches no fallback rule gets
    ``MODEL_RULE`` and a null forecast. ``y`` is the actual value at ``ds``.
    """
    n, step = col("n"), col("horizon")
    summary = (
        pack_series(series, keys)
        .withColumn("known", reverse(values_up_to(origin)))
        .withColumns(
            {
                "n": size("known"),
                "mean_y": array_mean(col("known")),
                "mean_of_last_3": array_mean(F.slice("known", 1, 3)),
            }
        )
    )
    last_ds = get("ds", n - 1)
    rules = {
        "no_history": (n == 0, lit(0.0)),
        "stale": (is_stale(last_ds, lit(origin)), lit(0.0)),
        "under_horizon": (n < step, col("mean_y")),
        "short": (n < MIN_ROWS, col("mean_of_last_3")),
        "gappy": (
            weeks_between(get("ds", 0), last_ds) + 1 - n > MAX_MISSING_WEEKS,
            get("known", 0),
        ),
        MODEL_RULE: (lit(True), lit(None).cast("double")),
    }
    outcomes = (
        when(condition, struct(lit(name).alias("rule_name"), yhat.alias("yhat")))
        for name, (condition, yhat) in rules.items()
    )
    week = get_forecast_week(origin, step, week_end)
    forecasts = summary.withColumn("horizon", explode_horizons(horizon)).withColumn(
        "outcome", coalesce(*outcomes)
    )
    return forecasts.select(
        *keys,
        step,
        week.alias("ds"),
        n.cast("bigint"),
        "outcome.*",
        value_at(week).alias("y"),
    )
