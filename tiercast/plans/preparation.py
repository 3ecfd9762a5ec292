"""Jobs that clean and join the input tables and expose the intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiercast.operators import panel
from tiercast.operators.dense import split_name, unpack_dense
from tiercast.operators.joins import find_skewed_keys
from tiercast.plans.inputs import LEAF, CountedInputs, Inputs
from tiercast.session import run_concurrently
from tiercast.settings import DEFAULTS, Settings
from tiercast.sources.outputs import Outputs


def prepare_panel(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the cleaned panel: sales rows with valid dates, joined with covariates and store attributes.

    Rows with invalid dates are quarantined and counted.
    """
    inputs = CountedInputs(spark, data_dir, settings)
    skewed_stores = find_skewed_keys(inputs.store_counts, "store")
    panel_df = panel.enrich_sales(
        inputs.sales, inputs.store_weeks, skewed_stores
    ).select(*panel.PANEL_COLUMNS)
    with Outputs(spark, "prepare_panel", out_dir) as outputs:
        written_df, _ = run_concurrently(
            spark,
            lambda: outputs.table("panel", panel_df),
            lambda: inputs.set_aside_undated(outputs),
        )
    return written_df


def encode_attributes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Encode store attributes as model features: floor area and an ordinal size class."""
    return panel.encode_stores(Inputs(spark, data_dir, settings).table("stores"))


def fill_missing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the covariates per store and week, with null markdowns and holiday flags filled with 0."""
    return Inputs(spark, data_dir, settings).covariates


def join_store_attributes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join store attributes to the covariates for each store and week, including future weeks."""
    return Inputs(spark, data_dir, settings).store_weeks


def clip_non_negative(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sales rows with valid dates, clipping negative sales (net returns) to 0."""
    return Inputs(spark, data_dir, settings).sales


def densify_panel(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one row per leaf and week, with missing weeks zero-filled, partitioned by train/validation split."""
    dense_df = unpack_dense(Inputs(spark, data_dir, settings).dense_leaves, LEAF)
    split_df = dense_df.select(
        "*", split_name(settings.backtest_origin, settings.validation_end)
    )
    with Outputs(spark, "densify_panel", out_dir) as outputs:
        return outputs.table("dense_panel", split_df, partition_by="split_name")


def aggregate_to_store(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the store-week panel that the store models train on.

    A store's departments share the same covariates, so sales are aggregated by store and week before the join.
    """
    return Inputs(spark, data_dir, settings).store_panel


def aggregate_to_total(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the chain-wide weekly series that the top-level model trains on."""
    return panel.aggregate_weekly_sales(Inputs(spark, data_dir, settings).sales)


def train_valid_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each store's weekly sales as training or validation data for the backtest."""
    series = panel.aggregate_weekly_sales(
        Inputs(spark, data_dir, settings).sales, "store"
    )
    return series.select(
        "*", split_name(settings.backtest_origin, settings.validation_end)
    )
