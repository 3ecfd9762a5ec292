"""Persisted tables that track the latest record per key: sales reports, tuned hyperparameters and fitted models."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, xxhash64
from tiercast.operators.joins import lookup_join
from tiercast.operators.updates import get_latest_records
from tiercast.sources.keyed_table import PARTITION_BY_STORE, KeyedTable
from tiercast.sources.schemas import TABLE_SCHEMAS, to_ddl

MODEL_KEY = ["learner", "store", "horizon"]
SAVE_ORDER = ("saved_at", "save_id")

# Splits repeat across a model's trees but not across models, so compression works better than dictionary encoding.
_PARQUET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.writer.version": "v2",
}


class LatestEventTable:
    """A table holding the latest event by ``order`` and the distinct event count for each key.

    The last column of ``order`` is the event ID. Events are deduplicated into a log, and the keys affected
    by a batch are recomputed from it, so the result is independent of arrival order, batching and duplicates.
    ``apply`` is idempotent and can be retried after a partial failure.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: Sequence[str],
        count_as: str,
        partition_by: str,
    ):
        self.keys = keys
        self.order = order
        self.count_as = count_as
        self.log = KeyedTable(
            spark, f"{path}/log", [order[-1], *keys], schema, partition_by
        )
        self.current = KeyedTable(
            spark, f"{path}/current", keys, f"{schema}, {count_as} bigint", partition_by
        )

    def apply(self, events: DataFrame) -> None:
        self.log.insert_new(events)
        logged_events = self.log.read(touched_by=events)
        if self.current.exists():
            logged_events = lookup_join(
                logged_events,
                events.select(*self.keys).distinct(),
                self.keys,
                "left_semi",
            )
        self.current.upsert(
            get_latest_records(logged_events, self.keys, self.order, self.count_as)
        )

    def replace(self, events: DataFrame) -> None:
        """Overwrite the log and current state with ``events``, which must already be deduplicated."""
        self.log.replace(events)
        self.current.replace(
            get_latest_records(self.log.read(), self.keys, self.order, self.count_as)
        )

    def read(self) -> DataFrame:
        return self.current.read()


def open_hyperparameter_store(spark: SparkSession, path: str) -> LatestEventTable:
    """Open the table of current best hyperparameters per model key. It accepts successful ``tuned_params`` rows."""
    return LatestEventTable(
        spark,
        path,
        to_ddl(TABLE_SCHEMAS["tuned_params"]),
        MODEL_KEY,
        SAVE_ORDER,
        "n_saves",
        PARTITION_BY_STORE,
    )


def filter_successful_saves(saves: DataFrame) -> DataFrame:
    """Drop failed saves (null ``params``) so that they do not overwrite earlier results."""
    return saves.filter(col("params").isNotNull())


def get_latest_hyperparameters(saves: DataFrame) -> DataFrame:
    return get_latest_records(
        filter_successful_saves(saves), MODEL_KEY, SAVE_ORDER
    ).select(*MODEL_KEY, "save_id", "params")


def to_tuned_params(best_params: DataFrame) -> DataFrame:
    """Convert the best ``params`` from a search to ``tuned_params`` rows stamped with the current time."""
    saves = filter_successful_saves(best_params).withColumn(
        "saved_at", lit(datetime.now(UTC))
    )
    return saves.withColumn("save_id", xxhash64(*MODEL_KEY, "saved_at")).select(
        *TABLE_SCHEMAS["tuned_params"]
    )
