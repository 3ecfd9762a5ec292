"""Track recent activity per leaf series. A leaf's state is bounded in size and changes only when it receives rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    datediff,
    greatest,
    inline_outer,
    lit,
    struct,
    when,
)

from tiercast.operators.eligibility import Eligibility
from tiercast.operators.fallback import is_stale
from tiercast.operators.hierarchy import CHAIN_HIERARCHY
from tiercast.operators.panel import build_calendar, with_parsed_dates

STATE_SCHEMA = "store long, dept long, last_ds date, recent_days array<struct<ds: date, n: long>>, batch_id long"


def build_batch_state(sales: DataFrame, batch_id: int, rule: Eligibility) -> DataFrame:
    """Build per-leaf activity state from a single micro-batch of raw ``sales``."""
    max_ds = lit(build_calendar(sales).agg(F.max("ds")).first()[0]).cast("date")
    events = with_parsed_dates(sales).select(
        *CHAIN_HIERARCHY.keys, col("ds").alias("last_ds"), "ds", lit(1).alias("n")
    )
    return _aggregate_recent_counts(
        events.withColumn("newest", max_ds), rule
    ).withColumn("batch_id", lit(batch_id))


def advance(state: DataFrame, batch_state: DataFrame, rule: Eligibility) -> DataFrame:
    """Merge ``build_batch_state`` output into ``state`` and return the updated leaves. Replayed batches are skipped."""
    leaf_keys = list(CHAIN_HIERARCHY.keys)
    previous_state = state.join(batch_state, leaf_keys, "left_semi").select(
        *leaf_keys, struct("*").alias("before")
    )
    pending = batch_state.join(previous_state, leaf_keys, "left").filter(
        "before is null or before.batch_id < batch_id"
    )
    last_ds = greatest("last_ds", "before.last_ds")
    daily_counts = inline_outer(
        concat("recent_days", coalesce("before.recent_days", array()))
    )
    merged = pending.select(
        *leaf_keys,
        "batch_id",
        last_ds.alias("last_ds"),
        last_ds.alias("newest"),
        daily_counts,
    )
    return _aggregate_recent_counts(merged, rule, "batch_id")


def classify_eligibility(state: DataFrame, rule: Eligibility) -> DataFrame:
    """Compute each leaf's ``eligible`` and ``stale`` flags at ``as_of``, the latest date across all leaves."""
    as_of = col("as_of")
    recent_rows = col("recent_rows")
    days_in_window = F.filter(
        "recent_days", lambda day: datediff(as_of, day["ds"]) < rule.days
    )
    with_counts = state.withColumn(
        "as_of", state.agg(F.max("last_ds")).scalar()
    ).withColumn(
        "recent_rows",
        aggregate(
            days_in_window, lit(0).cast("bigint"), lambda acc, day: acc + day["n"]
        ),
    )
    flags = (recent_rows >= rule.min_rows).alias("eligible"), is_stale(
        col("last_ds"), as_of
    ).alias("stale")
    return with_counts.select(
        *CHAIN_HIERARCHY.keys, as_of, "last_ds", recent_rows, *flags
    )


def _aggregate_recent_counts(
    counts: DataFrame, rule: Eligibility, *extra_keys: str
) -> DataFrame:
    """Sum ``n`` per leaf and day within the lookback window ending at ``newest``.

    The latest date never decreases, so older days are safe to evict.
    """
    recent_day = when(datediff("newest", "ds") < rule.days, col("ds"))
    return (
        counts.groupBy(*CHAIN_HIERARCHY.keys, *extra_keys, recent_day.alias("ds"))
        .agg(F.max("last_ds").alias("last_ds"), F.sum("n").alias("n"))
        .groupBy(*CHAIN_HIERARCHY.keys, *extra_keys)
        .agg(
            F.max("last_ds").alias("last_ds"),
            collect_list(when(col("ds").isNotNull(), struct("ds", "n"))).alias(
                "recent_days"
            ),
        )
    )
