"""Streaming jobs. Each processes all available input, then returns a snapshot of its output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tiercast.operators import panel
from tiercast.operators.accuracy import error_measures
from tiercast.operators.hierarchy import STORE_HIERARCHY
from tiercast.operators.registry import LatestEventTable
from tiercast.operators.smoothing import smooth
from tiercast.operators.updates import ARRIVAL_ORDER, LEAF_WEEK_KEY
from tiercast.plans.inputs import LEAF, STORE, Inputs, build_eligibility_rule
from tiercast.session import run_concurrently
from tiercast.settings import DEFAULTS, Settings
from tiercast.sources.keyed_table import (
    PARTITION_BY_STORE,
    PARTITION_BY_WEEK,
    KeyedTable,
)
from tiercast.sources.outputs import Outputs
from tiercast.sources.schemas import TABLE_SCHEMAS, to_ddl
from tiercast.sources.scratch import materialize
from tiercast.streaming import activity
from tiercast.streaming.runner import (
    read_input_stream,
    process_available_batches,
    with_cached_batch,
)

STORE_WEEK = [*STORE, "ds"]

# Exponential smoothing parameters: the fraction of each error applied to the level and seasonal components.
SMOOTHING_GAINS = (0.2, 0.1)


def stream_enrich_sales(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Clean and deduplicate incoming sales updates, add covariates and store attributes, and append the new ones."""
    inputs = Inputs(spark, data_dir, settings)
    updates = read_input_stream(inputs, "sales_updates")
    store_weeks = materialize(inputs.store_weeks, "store-weeks")

    def enrich(df: DataFrame) -> DataFrame:
        sales = panel.clean_sales(df).dropDuplicates(["update_id"])
        return panel.enrich_sales(sales, store_weeks).select(
            "update_id", *panel.PANEL_COLUMNS
        )

    with Outputs(spark, "stream_enrich_sales", out_dir) as outputs:
        table = KeyedTable(
            spark,
            outputs.path("enriched_sales"),
            ["update_id"],
            enrich(updates).schema,
            PARTITION_BY_WEEK,
        )
        _process_update_stream(
            updates,
            outputs,
            lambda batch: table.insert_new(materialize(enrich(batch), "batch")),
        )
    return table.read()


def stream_upsert_sales(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert the latest reported sales per leaf and week, handling out-of-order restatements."""
    updates = read_input_stream(Inputs(spark, data_dir, settings), "sales_updates")
    schema = to_ddl(dict(panel.clean_sales(updates).dtypes))
    with Outputs(spark, "stream_upsert_sales", out_dir) as outputs:
        path = outputs.path("latest_sales")
        table = LatestEventTable(
            spark,
            path,
            schema,
            LEAF_WEEK_KEY,
            ARRIVAL_ORDER,
            "n_updates",
            PARTITION_BY_WEEK,
        )
        _process_update_stream(
            updates, outputs, lambda batch: table.apply(panel.clean_sales(batch))
        )
    return table.read().select(*LEAF_WEEK_KEY, "update_id", "y", "n_updates")


def stream_hierarchy_rollup(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Incrementally update weekly sales totals at the store and chain levels."""
    nodes = STORE_HIERARCHY.series(
        _read_sales_stream(Inputs(spark, data_dir, settings))
    )
    updated_totals = nodes.select(
        STORE_HIERARCHY.unique_id(), "ds", STORE_HIERARCHY.node_level(), "y", "n_rows"
    )
    with Outputs(spark, "stream_hierarchy_rollup", out_dir) as outputs:
        totals = KeyedTable(
            spark,
            outputs.path("totals"),
            ["unique_id", "ds"],
            updated_totals.schema,
            PARTITION_BY_WEEK,
        )
        process_available_batches(
            updated_totals, outputs, lambda batch, _: totals.upsert(batch)
        )
    return totals.read()


def stream_forecast_accuracy(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Maintain forecast error metrics per store, recomputing them when a store receives rows for a forecast week."""
    inputs = Inputs(spark, data_dir, settings)
    forecasts = materialize(
        inputs.store_forecasts.dropna(subset="yhat"), "store-forecasts"
    )
    # Limit aggregation state to forecast weeks. The broadcast is small: at most one row per calendar week.
    sales = _read_sales_stream(inputs).join(
        broadcast(forecasts.select("ds").distinct()), "ds"
    )
    updated_totals = panel.aggregate_weekly_sales(sales, *STORE)

    def update_scores(batch: DataFrame) -> None:
        sales_with_forecasts = _upsert_weekly_sales(weekly_sales, batch).join(
            forecasts, STORE_WEEK
        )
        scores.upsert(
            sales_with_forecasts.groupBy(*scores.keys)
            .agg(*error_measures())
            .withColumnRenamed("n", "n_weeks")
        )

    with Outputs(spark, "stream_forecast_accuracy", out_dir) as outputs:
        weekly_sales = KeyedTable(
            spark,
            outputs.path("weekly_sales"),
            STORE_WEEK,
            updated_totals.schema,
            PARTITION_BY_STORE,
        )
        schema = (
            "round_date date, store bigint, n_weeks bigint, wmape double, rmse_k double"
        )
        scores = KeyedTable(
            spark,
            outputs.path("scores"),
            ["round_date", *STORE],
            schema,
            PARTITION_BY_STORE,
        )
        process_available_batches(
            updated_totals, outputs, with_cached_batch(update_scores)
        )
    return scores.read()


def stream_smoothing_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Update each store's exponential smoothing forecast using fixed smoothing parameters.

    A late row affects all later smoothed values, so each store with new rows is recomputed from its weekly totals.
    """
    updated_totals = panel.aggregate_weekly_sales(
        _read_sales_stream(Inputs(spark, data_dir, settings)), *STORE
    )

    def update_forecasts(batch: DataFrame) -> None:
        series = _upsert_weekly_sales(weekly_sales, batch)
        forecasts.upsert(
            smooth(
                series, STORE, settings.season_length, settings.horizon, SMOOTHING_GAINS
            )
        )

    with Outputs(spark, "stream_smoothing_forecast", out_dir) as outputs:
        weekly_sales = KeyedTable(
            spark,
            outputs.path("weekly_sales"),
            STORE_WEEK,
            updated_totals.schema,
            PARTITION_BY_STORE,
        )
        schema = "store bigint, horizon int, ds date, yhat double"
        forecasts = KeyedTable(
            spark,
            outputs.path("forecasts"),
            [*STORE, "horizon"],
            schema,
            PARTITION_BY_STORE,
        )
        process_available_batches(
            updated_totals, outputs, with_cached_batch(update_forecasts)
        )
    return forecasts.read()


def stream_series_eligibility(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Track which leaf series are eligible for the next forecast run and which are stale."""
    sales = read_input_stream(Inputs(spark, data_dir, settings), "dept_sales").select(
        *LEAF, "week_end"
    )
    rule = build_eligibility_rule(settings)

    def update_state(batch: DataFrame, batch_id: int) -> None:
        batch_state = materialize(
            activity.build_batch_state(batch, batch_id, rule), "batch"
        )
        state.upsert(
            activity.advance(state.read(touched_by=batch_state), batch_state, rule)
        )

    with Outputs(spark, "stream_series_eligibility", out_dir) as outputs:
        state = KeyedTable(
            spark,
            outputs.path("leaf_activity"),
            LEAF,
            activity.STATE_SCHEMA,
            PARTITION_BY_STORE,
        )
        process_available_batches(sales, outputs, update_state)
    return activity.classify_eligibility(state.read(), rule)


def _read_sales_stream(inputs: Inputs) -> DataFrame:
    return panel.clean_sales(read_input_stream(inputs, "dept_sales"))


def _process_update_stream(
    updates: DataFrame, outputs: Outputs, batch_handler: Callable[[DataFrame], None]
) -> None:
    """Run ``batch_handler`` on each micro-batch and quarantine updates with invalid dates in ``rejected_updates``."""
    rejected = KeyedTable(
        outputs.spark,
        outputs.path("rejected_updates"),
        ["update_id"],
        to_ddl(TABLE_SCHEMAS["sales_updates"]),
    )

    def process_batch(batch: DataFrame) -> None:
        run_concurrently(
            outputs.spark,
            lambda: batch_handler(batch),
            lambda: rejected.insert_new(panel.get_invalid_date_rows(batch)),
        )

    process_available_batches(updates, outputs, with_cached_batch(process_batch))


def _upsert_weekly_sales(
    weekly_sales: KeyedTable, updated_totals: DataFrame
) -> DataFrame:
    """Upsert the updated weekly totals and return the full history of the affected stores."""
    weekly_sales.upsert(updated_totals)
    return weekly_sales.read(touched_by=updated_totals).join(
        updated_totals.select(*STORE).distinct(), list(STORE), "left_semi"
    )
