"""Late-arriving and restated sales. Each update holds a leaf's full weekly amount, not a delta."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from tiercast.functions.numeric import or_zero, total
from tiercast.operators.hierarchy import CHAIN_HIERARCHY, STORE_HIERARCHY
from tiercast.operators.joins import lookup_join, filter_by_dates
from tiercast.operators.panel import aggregate_weekly_sales
from tiercast.sources.keyed_table import with_hash_join_hint

LEAF_WEEK_KEY = [*CHAIN_HIERARCHY.keys, "ds"]
ARRIVAL_ORDER = ("received_at", "update_id")

_MAX_GROUPS_PER_TASK = 1_000_000


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count_as: str = "n_rows"
) -> DataFrame:
    """Return the latest record by ``order`` and the row count for each key.

    Uses an aggregation rather than a ranking window, so hot keys are partially aggregated before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_record = max_by(struct(*value_columns), struct(*order))
    aggregated = df.groupBy(*keys).agg(
        latest_record.alias("winner"), count("*").alias(count_as)
    )
    return aggregated.select(*keys, "winner.*", count_as)


def build_initial_history(sales: DataFrame, n_rows: int = 0) -> DataFrame:
    """Build the sales history before any updates, with one row per leaf and week.

    The grouping key is nearly unique. If ``n_rows`` implies too many groups per task, the input is first repartitioned
    into smaller tasks. Salting by input partition ID keeps duplicates from different splits apart until aggregation.
    """
    n_tasks = math.ceil(n_rows / _MAX_GROUPS_PER_TASK)
    if n_tasks > sales.sparkSession.sparkContext.defaultParallelism:
        sales = sales.withColumn("_split", spark_partition_id()).repartition(
            n_tasks, *LEAF_WEEK_KEY, "_split"
        )
    null_update_columns = {
        "update_id": lit(None).cast("bigint"),
        "received_at": lit(None).cast("timestamp"),
    }
    return aggregate_weekly_sales(sales, *CHAIN_HIERARCHY.keys).withColumns(
        {"change_kind": lit("kept"), **null_update_columns}
    )


def get_history_upserts(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``history``: the ``updates`` that are new or newer than the existing record.

    ``updates`` must have one row per leaf and week. Arrival order, batching and replays do not affect the history.
    """
    existing = history.select(
        *LEAF_WEEK_KEY,
        col("change_kind").alias("was"),
        struct(*ARRIVAL_ORDER).alias("applied"),
    )
    # The semi-join lets a small batch be broadcast, so the history is scanned without a shuffle.
    matched = existing.join(
        with_hash_join_hint(updates.select(*LEAF_WEEK_KEY)), LEAF_WEEK_KEY, "left_semi"
    )
    joined = updates.join(matched, LEAF_WEEK_KEY, "left")
    is_newer = col("applied.update_id").isNull() | (
        struct(*ARRIVAL_ORDER) > col("applied")
    )
    change_kind = when(col("was").isin("kept", "updated"), "updated").otherwise(
        "inserted"
    )
    upserts = joined.filter(is_newer).withColumns(
        {"y": or_zero(col("y")), "change_kind": change_kind}
    )
    return upserts.select(*history.columns)


def aggregate_upper_levels(history: DataFrame) -> DataFrame:
    """Roll up weekly ``y`` to each store and the total, counting their updated leaves in ``n_updated``."""
    aggregated = STORE_HIERARCHY.rollup(
        history,
        ["ds"],
        total(col("y")).alias("y"),
        count("update_id").alias("n_updated"),
    )
    return aggregated.select(
        STORE_HIERARCHY.unique_id(), STORE_HIERARCHY.node_level(), *aggregated.columns
    )


def changed_totals(
    totals: DataFrame, history: DataFrame, updates: DataFrame
) -> DataFrame:
    """Recompute the rows of ``totals`` affected by ``updates`` from the already merged ``history``.

    Only affected store-weeks are re-aggregated from their leaves. The total reuses the other stores' existing sums.
    """
    store_week_key = ["store", "ds"]
    affected_keys = updates.select(*store_week_key).distinct()
    affected_leaves = lookup_join(
        history,
        affected_keys.withColumn("is_touched", lit(True)),
        store_week_key,
        "inner",
    ).select(
        *store_week_key,
        "y",
        col("update_id").isNotNull().cast("bigint").alias("n_updated"),
        "is_touched",
    )
    unaffected_stores = (
        filter_by_dates(totals.filter(col("store").isNotNull()), updates)
        .join(affected_keys, store_week_key, "left_anti")
        .select(*store_week_key, "y", "n_updated", lit(False).alias("is_touched"))
    )
    aggregated = STORE_HIERARCHY.rollup(
        affected_leaves.union(unaffected_stores),
        ["ds"],
        total(col("y")).alias("y"),
        F.sum("n_updated").alias("n_updated"),
        bool_or("is_touched").alias("is_touched"),
    )
    updated_totals = aggregated.filter("is_touched").select(
        STORE_HIERARCHY.unique_id(), STORE_HIERARCHY.node_level(), "*"
    )
    return updated_totals.select(*totals.columns)
