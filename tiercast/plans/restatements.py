"""Jobs that apply late-arriving and restated sales to stored tables. Runs that share an ``out_dir`` are incremental."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiercast.operators import panel, updates
from tiercast.plans.inputs import Inputs
from tiercast.session import run_concurrently
from tiercast.settings import DEFAULTS, Settings
from tiercast.sources.keyed_table import PARTITION_BY_WEEK, KeyedTable
from tiercast.sources.outputs import Outputs
from tiercast.sources.scratch import materialize

NODE_WEEK = ["unique_id", "ds"]


def merge_sales_updates(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest update for each leaf and week into the sales history table and return the merged history."""
    with Outputs(spark, "merge_sales_updates", out_dir) as outputs:
        history, updates_df = _open_history(Inputs(spark, data_dir, settings), outputs)
        history.upsert(
            updates.get_history_upserts(history.read(touched_by=updates_df), updates_df)
        )
    return history.read().drop("received_at")


def refresh_hierarchy_totals(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh the store and chain totals and return their before and after values for the affected weeks.

    Totals are recomputed from the merged history rather than adjusted by deltas, so the job is idempotent.
    """
    with Outputs(spark, "refresh_hierarchy_totals", out_dir) as outputs:
        history, updates_df = _open_history(Inputs(spark, data_dir, settings), outputs)
        totals = _open_or_create_table(
            outputs, "totals", NODE_WEEK, updates.aggregate_upper_levels(history.read())
        )
        history.upsert(
            updates.get_history_upserts(history.read(touched_by=updates_df), updates_df)
        )
        before_df = totals.read(touched_by=updates_df)
        merged_df = history.read(touched_by=updates_df)
        after_df = materialize(
            updates.changed_totals(before_df, merged_df, updates_df), "changed-totals"
        )
        totals.upsert(after_df)
    comparison_df = after_df.join(
        before_df.select(*NODE_WEEK, col("y").alias("y_before")), NODE_WEEK, "left"
    )
    return comparison_df.select(
        *NODE_WEEK, "node_level", "y_before", col("y").alias("y_after"), "n_updated"
    )


def _open_history(inputs: Inputs, outputs: Outputs) -> tuple[KeyedTable, DataFrame]:
    """Return the history table and the latest update per leaf and week. Quarantine updates without a valid date."""
    raw_updates_df = inputs.table("sales_updates")
    initial_df = updates.build_initial_history(
        inputs.sales, inputs.table("dept_sales").count()
    )
    latest_df = updates.get_latest_records(
        panel.clean_sales(raw_updates_df), updates.LEAF_WEEK_KEY, updates.ARRIVAL_ORDER
    )
    history, updates_df, _ = run_concurrently(
        inputs.spark,
        lambda: _open_or_create_table(
            outputs, "history", updates.LEAF_WEEK_KEY, initial_df
        ),
        lambda: materialize(latest_df, "updates"),
        lambda: outputs.set_aside(
            "rejected_updates", panel.get_invalid_date_rows(raw_updates_df)
        ),
    )
    return history, updates_df


def _open_or_create_table(
    outputs: Outputs, name: str, keys: list[str], initial: DataFrame
) -> KeyedTable:
    table = KeyedTable(
        outputs.spark, outputs.path(name), keys, initial.schema, PARTITION_BY_WEEK
    )
    if not table.exists():
        table.replace(initial)
    return table
