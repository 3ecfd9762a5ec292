"""Correlations of a series with its lags, leads and covariates. Offsets are measured in rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    reverse,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tiercast.functions.numeric import CONSTANT_TOLERANCE, array_mean, pearson
from tiercast.kernels.correlation import pairwise_pearson
from tiercast.operators.series import map_series, pack_series, with_parent_columns
from tiercast.operators.windows import changes, lead_names
from tiercast.sources.scratch import materialize

_Z_95 = 1.96


def autocorrelation(series: DataFrame, keys: Sequence[str], max_lag: int) -> DataFrame:
    """Compute ``acf`` and Bartlett's 95% ``band`` for ``lag_k`` 0 to min(max_lag, n - 1); null for constant series."""
    lag = col("lag_k")
    preceding_acf = F.slice("r", 2, greatest(lag - 1, lit(0)))
    band = _Z_95 * sqrt((1 + 2 * _dot(preceding_acf, preceding_acf)) / col("n"))
    df = _compute_acf_arrays(series, keys, max_lag).select(
        *keys, "n", "r", posexplode("r").alias("lag_k", "acf")
    )
    return df.select(*keys, lag, "acf", _confidence_band(col("acf"), band))


def partial_autocorrelation(
    series: DataFrame, keys: Sequence[str], max_lag: int
) -> DataFrame:
    """Compute ``pacf`` and its 95% ``band``, solving the Yule-Walker equations by Durbin-Levinson recursion."""

    def build_state(weights: Column, variance: Column, pacf: Column) -> Column:
        return struct(
            weights.alias("weights"), variance.alias("variance"), pacf.alias("pacf")
        )

    def solve_next_order(acc: Column, r: Column) -> Column:
        predicted_r = _dot(reverse(acc.weights), F.slice("r", 2, size(acc.weights)))

        def update_state(phi: Column) -> Column:
            weights = zip_with(
                acc.weights,
                reverse(acc.weights),
                lambda w, w_reversed: w - phi * w_reversed,
            )
            return build_state(
                array_append(weights, phi),
                acc.variance * (1 - phi * phi),
                array_append(acc.pacf, phi),
            )

        return transform(
            array(try_divide(r - predicted_r, acc.variance)), update_state
        )[0]

    initial_state = build_state(
        array().cast("array<double>"), lit(1.0), F.slice("r", 1, 1)
    )
    pacf_array = aggregate(
        F.slice("r", 2, max_lag), initial_state, solve_next_order, lambda acc: acc.pacf
    )
    df = _compute_acf_arrays(series, keys, max_lag).select(
        *keys, "n", posexplode(pacf_array).alias("lag_k", "pacf")
    )
    return df.select(
        *keys, "lag_k", "pacf", _confidence_band(col("pacf"), _Z_95 / sqrt("n"))
    )


def lead_correlations(series: DataFrame, keys: Sequence[str], leads: int) -> DataFrame:
    """Compute Pearson's ``r`` and ``n_pairs`` between ``y`` and its value ``lead_k`` rows later."""
    exploded = _explode_offsets(series, keys, "lead_k", 1, leads)
    return exploded.groupBy(*keys, "lead_k").agg(
        *_build_correlation_aggs(get("y", col("row") + col("lead_k")))
    )


def change_correlations(
    series: DataFrame, keys: Sequence[str], lags: int, threshold: float
) -> DataFrame:
    """Return the changes ('diff' or 'pct') at lags 0 to ``lags`` with |r| > ``threshold`` against ``y``."""
    lag_index = col("row") - col("lag_k")
    exprs = changes(get("y", lag_index - 1), get("y", lag_index))
    exploded = _explode_offsets(series, keys, "lag_k", 0, lags).withColumns(exprs)
    aggs = (
        struct(
            lit(kind).alias("change_kind"), "lag_k", *_build_correlation_aggs(col(kind))
        )
        for kind in exprs
    )
    per_lag = exploded.groupBy(*keys, "lag_k").agg(array(*aggs).alias("both"))
    return per_lag.select(*keys, inline("both")).filter(F.abs("r") > threshold)


def correlation_pairs(
    series: DataFrame,
    keys: Sequence[str],
    covariates: Sequence[str],
    leads: int,
    parent_df: DataFrame | None = None,
) -> DataFrame:
    """Compute pairwise ``r`` and ``n_pairs`` for ``y``, its leads and the covariates, with ``col_a`` < ``col_b``.

    Covariates come from ``parent_df`` (one row per first key and date) if provided, otherwise from ``series``.
    """
    matrix, names = _compute_correlation_matrix_rows(
        series, keys, covariates, leads, parent_df
    )
    cells = matrix.select(
        *keys,
        col("feature").alias("col_a"),
        "n_pairs",
        posexplode("r").alias("position", "r"),
    )
    pairs = cells.withColumns(
        {"col_b": get(names, "position"), "n_pairs": get("n_pairs", "position")}
    )
    return pairs.filter(col("col_a") < col("col_b")).select(
        *keys, "col_a", "col_b", "n_pairs", "r"
    )


def find_correlated_columns(
    series: DataFrame,
    keys: Sequence[str],
    covariates: Sequence[str],
    leads: int,
    threshold: float,
    parent_df: DataFrame | None = None,
) -> DataFrame:
    """Return the columns whose absolute correlation with ``y`` and each of its leads exceeds ``threshold``."""
    matrix, _ = _compute_correlation_matrix_rows(
        series, keys, covariates, leads, parent_df
    )
    abs_r = transform(
        F.slice("r", 1, leads + 1), lambda r: coalesce(F.abs(r), lit(-1.0))
    )
    scores = matrix.select(
        *keys,
        "feature",
        get("r", 0).alias("r_target"),
        array_min(abs_r).alias("min_abs_r"),
    )
    return scores.filter(col("min_abs_r") > threshold)


def _compute_acf_arrays(
    series: DataFrame, keys: Sequence[str], max_lag: int
) -> DataFrame:
    """Return each series' length ``n`` and ACF array ``r`` from lag 0. All lags share one mean and denominator."""
    mean = when(array_max("y") > array_min("y"), array_mean(col("y")))
    packed = pack_series(series, keys).select(
        *keys, "y", size("y").alias("n"), mean.alias("mean")
    )
    exploded = packed.select("*", posexplode("y").alias("row", "value"))
    products_sql = ", ".join(
        f"sum((value - mean) * (get(y, row - {lag}) - mean))"
        for lag in range(max_lag + 1)
    )
    sums = exploded.groupBy(*keys, "n").agg(
        expr(f"array({products_sql})").alias("products")
    )
    acf_array = transform(
        F.slice("products", 1, col("n")),
        lambda product: try_divide(product, get("products", 0)),
    )
    return sums.select(*keys, "n", acf_array.alias("r"))


def _explode_offsets(
    series: DataFrame, keys: Sequence[str], offset_col: str, start: int, end: int
) -> DataFrame:
    """Emit each ``row`` and ``value`` with its full packed series, once per offset. These rows are never shuffled."""
    offsets = pack_series(series, keys).withColumn(
        offset_col, explode(sequence(lit(start), lit(end)))
    )
    return offsets.select(*keys, offset_col, "y", posexplode("y").alias("row", "value"))


def _dot(left: Column, right: Column) -> Column:
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )


def _confidence_band(estimate: Column, half_width: Column) -> Column:
    return when(
        estimate.isNotNull(), when(col("lag_k") == 0, 0.0).otherwise(half_width)
    ).alias("band")


def _build_correlation_aggs(other: Column) -> tuple[Column, Column]:
    return count(other).alias("n_pairs"), pearson(col("value"), other).alias("r")


def _compute_correlation_matrix_rows(
    series: DataFrame,
    keys: Sequence[str],
    covariates: Sequence[str],
    leads: int,
    parent_df: DataFrame | None,
) -> tuple[DataFrame, Column]:
    """Return ``n_pairs`` and ``r`` arrays per series and ``feature``, plus the column names that index them.

    One matrix product per series avoids updating hundreds of aggregates for each input row.
    """
    names = lit(["y", *lead_names(leads), *covariates])
    lead_arrays = [F.slice("y", k + 1, size("y")) for k in range(1, leads + 1)]
    if parent_df is None:
        packed = pack_series(series.repartition(*keys), keys, ["y", *covariates])
    else:
        packed_target = materialize(
            pack_series(series.repartition(*keys), keys), "packed-series"
        )
        packed = with_parent_columns(packed_target, keys, parent_df, covariates)
    matrices = map_series(
        packed,
        lambda columns: pairwise_pearson(columns, columns, CONSTANT_TOLERANCE),
        inputs=[array("y", *lead_arrays, *covariates)],
        returns="n_pairs array<array<bigint>>, r array<array<double>>",
        keep=keys,
    )
    return (
        matrices.select(
            *keys, inline(arrays_zip(names.alias("feature"), "n_pairs", "r"))
        ),
        names,
    )
