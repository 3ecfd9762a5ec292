"""Joins between a large fact table and its lookup tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    datediff,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    unix_date,
    xxhash64,
)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup`` table with one row per key.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from a
    shuffle. A lookup table just grouped by the join keys would skip its shuffle, leaving the skewed key
    in a single task. Adding the keys' hash as a join key forces that shuffle. A lookup table that turns
    out to be small is still broadcast.
    """
    dtypes = dict(df.dtypes)
    key_hash = xxhash64(*(expr(f"cast(`{key}` as {dtypes[key]})") for key in keys))
    hashed_df = df.withColumn("_key_hash", key_hash)
    hashed_lookup = lookup.withColumn("_key_hash", key_hash)
    return hashed_df.join(hashed_lookup, ["_key_hash", *keys], how).drop("_key_hash")


def find_skewed_keys(
    df: DataFrame, key: str, min_rows: int = 20_000, n_parts: int | None = None
) -> DataFrame:
    """Return the ``key`` values with too many rows for one of ``n_parts`` partitions, and the ``n_salts`` each needs.

    The result has fewer than ``n_parts`` rows (default: the shuffle partition count), which bounds its broadcast
    size. For pre-aggregated input, an ``n_rows`` column gives the number of rows each record represents.
    """
    counts = df.groupBy(key).agg(
        (F.sum("n_rows") if "n_rows" in df.columns else count("*")).alias("count")
    )
    n_parts = n_parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_partition = counts.agg(F.sum("count")).scalar() / n_parts
    n_salts = ceil(col("count") / greatest(rows_per_partition, lit(min_rows))).cast(
        "int"
    )
    return counts.select(key, n_salts.alias("n_salts")).filter(col("n_salts") > 1)


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], skewed_keys: DataFrame
) -> DataFrame:
    """Run ``lookup_join`` on rows read directly from a scan, salting ``skewed_keys`` across several tasks.

    Duplicate rows compress so well that AQE, which measures bytes, misses the skew. No column distinguishes
    duplicates, so the salt is derived from the input partition ID, which is stable across task retries.
    """
    return lookup_join(
        *_add_salt(df, lookup, skewed_keys, spark_partition_id()), [*keys, "_salt"]
    ).drop("_salt")


def repartitioned_lookup_join(
    df: DataFrame, lookup: DataFrame, row_keys: Sequence[str], n_partitions: int
) -> DataFrame:
    """Left-join on the first of ``row_keys`` using ``n_partitions`` balanced partitions determined only by the keys."""
    # Use several small buckets per partition to smooth out uneven hash distribution.
    skewed_keys = find_skewed_keys(
        df, row_keys[0], min_rows=1, n_parts=8 * n_partitions
    )
    on = [row_keys[0], "_salt"]
    df, lookup = (
        side.repartition(n_partitions, *on)
        for side in _add_salt(df, lookup, skewed_keys, F.hash(*row_keys))
    )
    return df.join(lookup, on, "left").drop("_salt")


def _add_salt(
    df: DataFrame, lookup: DataFrame, skewed_keys: DataFrame, seed: Column
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` derived from ``seed`` to ``df``, and replicate each ``lookup`` row for every salt of its key."""

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = side.join(
            broadcast(skewed_keys), skewed_keys.columns[0], "left"
        ).fillna(1, "n_salts")
        return with_salt_counts.withColumn("_salt", salt).drop("n_salts")

    all_salts = explode(sequence(lit(0), col("n_salts") - 1))
    return with_salt(df, pmod(seed, "n_salts")), with_salt(lookup, all_salts)


def filter_by_dates(df: DataFrame, *date_dfs: DataFrame) -> DataFrame:
    """Keep rows whose ``ds`` is in any of ``date_dfs``, without shuffling them. Calendar size bounds the broadcast."""
    dates = reduce(
        lambda acc, x: acc.union(x), (date_df.select("ds") for date_df in date_dfs)
    )
    return df.join(broadcast(dates.distinct()), "ds", "left_semi")


def join_lookback_windows(df: DataFrame, origins: DataFrame, days: int) -> DataFrame:
    """Join each row to every ``round_date`` in ``origins`` whose ``days``-day lookback window contains its ``ds``.

    Dates are bucketed into bins of ``days`` days. A window overlaps at most two bins, which turns the
    range join into an equi-join and limits the broadcast side to two rows per calendar day.
    """
    window_end = unix_date("round_date")
    bins = sequence(floor((window_end - (days - 1)) / days), floor(window_end / days))
    windows = (
        origins.select("round_date").distinct().withColumn("_block", explode(bins))
    )
    return (
        df.withColumn("_block", floor(unix_date("ds") / days))
        .join(broadcast(windows), "_block")
        .filter(datediff("round_date", "ds").between(0, days - 1))
        .drop("_block")
    )
