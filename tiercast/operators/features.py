"""Feature engineering for direct forecasting, which fits a separate model per horizon."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    reverse,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from tiercast.functions.dates import WEEK_END_DAY, explode_horizons, get_forecast_week
from tiercast.functions.numeric import CONSTANT_TOLERANCE, array_mean
from tiercast.kernels.correlation import lags_in_band
from tiercast.operators.dense import values_up_to
from tiercast.operators.series import map_series, pack_series, spread
from tiercast.operators.windows import COMPONENTS, with_seasonal_decomposition

# Applied to packed series (one row each) before they are exploded by horizon. May filter, repartition or add columns.
DataFrameTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LagSpec:
    """Configuration for selecting the lag features of each horizon h.

    Candidates are ``y``, the ``covariates`` and, if ``season_length`` is set, the seasonal components,
    each lagged by h to h + lags - 1 rows. Those with corr_limit < |r| < corr_ceiling against ``y`` are selected.
    """

    covariates: tuple[str, ...] = ()
    horizon: int = 8
    lags: int = 8
    corr_limit: float = 0.3
    corr_ceiling: float = 0.9
    season_length: int | None = 52
    week_end: str = WEEK_END_DAY

    @property
    def sources(self) -> list[str]:
        return ["y", *self.covariates, *(COMPONENTS if self.season_length else ())]


def count_warm_up_rows(lags: int) -> Column:
    """Count the leading rows of a series that have incomplete lags for the current ``horizon``."""
    return col("horizon") + (lags - 1)


def with_non_constant_flag(packed: DataFrame) -> DataFrame:
    """Add ``n_distinct`` (distinct non-null count) and ``kept`` (true unless that count is 1) to packed series."""
    # Adding 0 normalizes -0.0 to 0.0.
    n_distinct = size(
        array_compact(array_distinct(transform("y", lambda value: value + 0.0)))
    )
    return packed.withColumn("n_distinct", n_distinct.cast("bigint")).withColumn(
        "kept", col("n_distinct") != 1
    )


def standardize(packed: DataFrame, keys: Sequence[str], origin: date) -> DataFrame:
    """Unpack series and add ``scaled`` = (value - center) / spread, using statistics computed up to ``origin``.

    ``spread`` is the population standard deviation, or 1 for a constant series. ``unscale`` inverts the scaling.
    """
    train_values = col("known")
    center = col("center")
    is_constant = array_min(train_values) == array_max(train_values)
    stddev = sqrt(
        array_mean(transform(train_values, lambda value: F.pow(value - center, 2)))
    )
    return (
        packed.withColumn("known", array_compact(values_up_to(origin)))
        .withColumn(
            "center",
            when(is_constant, get(train_values, 0)).otherwise(array_mean(train_values)),
        )
        .withColumn("spread", when(is_constant, 1.0).otherwise(stddev))
        .select(*keys, center, "spread", inline(arrays_zip("ds", "y")))
        .withColumns(
            {
                "is_train": col("ds") <= lit(origin),
                "scaled": try_divide(col("y") - center, "spread"),
            }
        )
    )


def unscale(scaled: Column) -> Column:
    return scaled * col("spread") + col("center")


def build_horizon_lags(
    series: DataFrame,
    keys: Sequence[str],
    covariates: Sequence[str],
    horizon: int,
    lags: int,
) -> DataFrame:
    """Build a ``<column>_lags`` array of lags h to h + lags - 1 for each row and horizon h.

    Rows with incomplete lags are dropped. The arrays are sliced from the packed series, so each value
    is shuffled once rather than once per horizon and lag.
    """
    columns = ["y", *covariates]
    packed = pack_series(spread(series, keys), keys, columns)
    reversed_series = packed.select(
        *keys, "ds", *(reverse(name).alias(name) for name in columns)
    )
    df = reversed_series.select(
        *keys,
        *columns,
        size("ds").alias("n"),
        posexplode(reverse("ds")).alias("age", "ds"),
    )
    valid_df = df.withColumn("horizon", explode_horizons(horizon)).filter(
        col("age") + count_warm_up_rows(lags) < col("n")
    )
    start = col("age") + col("horizon") + 1
    lag_arrays = (F.slice(name, start, lags).alias(f"{name}_lags") for name in columns)
    return valid_df.select(
        *keys, "horizon", "ds", get("y", "age").alias("y"), *lag_arrays
    )


def select_lags(
    series: DataFrame,
    keys: Sequence[str],
    spec: LagSpec,
    origin: date,
    preprocess: DataFrameTransform | None = None,
) -> DataFrame:
    """Return one row per series and horizon with its ``selected`` features (feature, r, source, lag) sorted by name.

    ``history`` holds the packed ``spec.sources`` aligned to ``dates``, and ``source`` is an index into it. The
    series is truncated at ``origin`` first to prevent data leakage into feature selection. Covariates missing
    from ``series`` must be added as arrays by ``preprocess``.
    """
    train_df = spread(series.filter(col("ds") <= lit(origin)), keys)
    if spec.season_length:
        train_df = with_seasonal_decomposition(train_df, keys, spec.season_length)
    packed = pack_series(
        train_df, keys, [name for name in spec.sources if name in train_df.columns]
    )
    packed = preprocess(packed) if preprocess else packed
    packed = (
        packed.withColumnRenamed("ds", "dates")
        .withColumn("history", array(*spec.sources))
        .drop(*spec.sources)
    )
    thresholds = {
        "low": spec.corr_limit,
        "high": spec.corr_ceiling,
        "tolerance": CONSTANT_TOLERANCE,
    }
    lags_df = map_series(
        packed,
        partial(lags_in_band, horizon=spec.horizon, lags=spec.lags, **thresholds),
        inputs=["history"],
        returns="source array<array<int>>, lag array<array<int>>, r array<array<double>>",
        keep=packed.columns,
    )

    def add_feature_name(feature: Column) -> Column:
        name = concat(
            get(lit(spec.sources), feature.source),
            lit("_lag"),
            feature.lag.cast("string"),
        )
        return struct(
            name.alias("feature"),
            *(feature[field].alias(field) for field in ("r", "source", "lag")),
        )

    exploded = lags_df.select(
        *packed.columns,
        posexplode(arrays_zip("source", "lag", "r")).alias("step", "own"),
    )
    by_horizon = exploded.select(
        *packed.columns, (col("step") + 1).alias("horizon"), "own.*"
    )
    selected = sort_array(transform(arrays_zip("source", "lag", "r"), add_feature_name))
    return by_horizon.select(*packed.columns, "horizon", selected.alias("selected"))


def build_design_matrices(
    series: DataFrame,
    keys: Sequence[str],
    spec: LagSpec,
    origin: date,
    preprocess: DataFrameTransform | None = None,
) -> DataFrame:
    """Extend the output of ``select_lags`` so that each row holds the inputs for one regression.

    The last ``n_train`` rows of the history are the training set. ``next_x`` is the feature vector for the
    forecast week ``ds``, which is treated as ``horizon`` rows after the last observation. ``mean_y`` and
    ``is_constant`` are computed over the full history.
    """
    y, n = get("history", 0), size("dates")
    is_constant = array_max(y) - array_min(y) <= CONSTANT_TOLERANCE
    return select_lags(series, keys, spec, origin, preprocess).withColumns(
        {
            "ds": get_forecast_week(origin, col("horizon"), spec.week_end),
            "n_train": greatest(n - count_warm_up_rows(spec.lags), lit(0)),
            "mean_y": when(is_constant, get(y, 0)).otherwise(array_mean(y)),
            "is_constant": is_constant,
            "feature_names": col("selected.feature"),
            "next_x": _features_at(n - 1 + col("horizon")),
        }
    )


def explode_design_matrices(
    design_matrices: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Explode each design matrix into 'train' rows and one 'predict' row, with an intercept as the last feature."""
    n = size("dates")
    # Build the rows before exploding to avoid copying the history into each one.
    rows = transform(
        sequence(n - col("n_train"), n),
        lambda index: struct(
            coalesce(get("dates", index), "ds").alias("ds"),
            when(index < n, "train").otherwise("predict").alias("row_role"),
            get(get("history", 0), index).alias("y"),
            when(index < n, _features_at(index))
            .otherwise(col("next_x"))
            .alias("values"),
        ),
    )
    names = concat("feature_names", lit(["constant"])).alias("feature_names")
    exploded = design_matrices.select(*keys, "horizon", names, inline(rows))
    values = concat("values", lit([1.0])).alias("feature_values")
    return exploded.select(
        *keys, "horizon", "ds", "row_role", "y", "feature_names", values
    )


def _features_at(index: Column) -> Column:
    return transform(
        "selected",
        lambda feature: get(get("history", feature.source), index - feature.lag),
    )
