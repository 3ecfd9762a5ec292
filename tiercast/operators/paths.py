"""Summaries of forecast sample paths: ``draws`` arrays whose h-th element is for h weeks after ``round_date``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, get, percentile, posexplode

from tiercast.functions.dates import add_weeks
from tiercast.functions.numeric import clip_negative, stable_sum
from tiercast.operators.hierarchy import Hierarchy


def explode_sample_paths(paths: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode sample paths into one row per non-null ``draw``, with its ``horizon``."""
    id_cols = [*keys, "round_date", "sample_no"]
    exploded = paths.select(*id_cols, posexplode("draws").alias("step", "draw")).filter(
        col("draw").isNotNull()
    )
    return exploded.select(
        *id_cols, (col("step") + 1).alias("horizon"), col("draw").cast("double")
    )


def aggregate_draws_by_node(draws: DataFrame, hierarchy: Hierarchy) -> DataFrame:
    """Roll up draws to every hierarchy node by summing the leaf draws with the same ``sample_no``.

    Percentiles of these sums give valid prediction intervals; sums of the leaf percentiles do not.
    """
    return hierarchy.rollup(
        draws,
        ["round_date", "sample_no", "horizon"],
        stable_sum(col("draw")).alias("draw"),
    )


def summarise_draws(
    draws: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Compute the mean ``yhat`` and exact interpolated percentiles, clipped at 0. Groups have one value per sample."""
    summary = draws.groupBy(*keys, "round_date", "horizon").agg(
        count("*").alias("n_samples"),
        avg("draw").alias("mean"),
        percentile("draw", [p / 100 for p in percentiles]).alias("bounds"),
    )
    return summary.select(
        *keys,
        "round_date",
        "horizon",
        add_weeks(col("round_date"), col("horizon")).alias("ds"),
        "n_samples",
        clip_negative(col("mean")).alias("yhat"),
        *(
            clip_negative(get("bounds", i)).alias(f"p_{p}")
            for i, p in enumerate(percentiles)
        ),
    )
