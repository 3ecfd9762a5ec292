"""Jobs that describe the hierarchy and profile the history of its series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from tiercast.operators import history
from tiercast.operators.hierarchy import CHAIN_HIERARCHY
from tiercast.plans.inputs import LEAF, STORE, Inputs, build_eligibility_rule
from tiercast.settings import DEFAULTS, Settings
from tiercast.sources.outputs import Outputs
from tiercast.sources.scratch import materialize


def hierarchy_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up sales to the total, store and leaf levels in a single table of actuals with path IDs."""
    nodes_df = CHAIN_HIERARCHY.series(Inputs(spark, data_dir, settings).sales)
    return nodes_df.select(
        CHAIN_HIERARCHY.unique_id(),
        "ds",
        CHAIN_HIERARCHY.node_level(),
        CHAIN_HIERARCHY.parent_id(),
        "y",
        "n_rows",
    )


def series_ids(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a lookup table of each node's path ID, parent, level, series key and key columns."""
    nodes_df = CHAIN_HIERARCHY.nodes(Inputs(spark, data_dir, settings).sales)
    return nodes_df.select(
        CHAIN_HIERARCHY.unique_id(),
        CHAIN_HIERARCHY.parent_id(),
        CHAIN_HIERARCHY.node_level(),
        CHAIN_HIERARCHY.series_key(),
        *LEAF,
    )


def summing_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the summing matrix as an edge list from each node to the leaves it aggregates."""
    edges_df = CHAIN_HIERARCHY.summing_edges(Inputs(spark, data_dir, settings).sales)
    return edges_df.select("unique_id", "leaf_id", "node_level", *LEAF, "n_leaves")


def top_volume_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the ``top_n`` stores and leaves by sales volume."""
    top_df = CHAIN_HIERARCHY.top_by_volume(
        Inputs(spark, data_dir, settings).sales, settings.top_n
    )
    return top_df.select(
        CHAIN_HIERARCHY.node_level(),
        "volume_rank",
        CHAIN_HIERARCHY.unique_id(),
        "volume",
    )


def series_observation_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each leaf's rows, weeks and missing weeks to identify series too short or sparse to model."""
    counts_df = history.observation_counts(
        Inputs(spark, data_dir, settings).sales, LEAF
    )
    return counts_df.select(CHAIN_HIERARCHY.series_key(), "*").drop(*LEAF)


def ratio_split_date(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each node's train/validation split date by applying ``split_ratio`` to its date range."""
    return CHAIN_HIERARCHY.named(
        history.split_by_ratio(
            Inputs(spark, data_dir, settings).sales,
            CHAIN_HIERARCHY,
            settings.split_ratio,
        )
    )


def future_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each node's forecast weeks for both origins, with its history length and last observed date at each."""
    sales_df = Inputs(spark, data_dir, settings).sales
    calendar_df = history.weeks_to_forecast(
        sales_df,
        CHAIN_HIERARCHY,
        settings.origins,
        settings.horizon,
        settings.week_end_day,
    )
    return calendar_df.select(
        "round_date",
        CHAIN_HIERARCHY.unique_id(),
        "horizon",
        "ds",
        "n_history",
        "last_ds",
    )


def ineligible_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the leaves with too little recent history for reconciliation at each stored forecast origin."""
    inputs = Inputs(spark, data_dir, settings)
    rule = build_eligibility_rule(settings)
    forecasts_df = inputs.table("leaf_forecasts")
    return rule.ineligible(
        inputs.sales.withColumn("n_rows", lit(1)), forecasts_df, CHAIN_HIERARCHY
    )


def filter_series(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Return each origin's recent actuals, excluding ineligible leaves, and write out those leaves' forecasts."""
    inputs = Inputs(spark, data_dir, settings)
    rule = build_eligibility_rule(settings)
    forecasts_df = inputs.table("leaf_forecasts")
    dates_df = (
        forecasts_df.select("round_date")
        .distinct()
        .select(explode(rule.recent_days()).alias("ds"))
    )
    series_df = materialize(inputs.node_series_on(dates_df), "recent-series")
    ineligible_df = inputs.leaf_forecasts.join(
        rule.ineligible(series_df, forecasts_df, CHAIN_HIERARCHY),
        ["round_date", *LEAF],
        "left_semi",
    )
    with Outputs(spark, "filter_series", out_dir) as outputs:
        outputs.table(
            "ineligible_forecasts",
            ineligible_df.withColumnRenamed("yhat", "prediction"),
        )
    recent_df = rule.recent_series(series_df, forecasts_df, CHAIN_HIERARCHY)
    return recent_df.select(
        "round_date",
        CHAIN_HIERARCHY.unique_id(),
        "ds",
        CHAIN_HIERARCHY.series_key(),
        "y",
    )


def approx_active_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of recently active leaves and stores per week, for sizing a forecast run."""
    sales_df = Inputs(spark, data_dir, settings).sales
    return history.recent_activity(
        sales_df,
        {"active_leaves": LEAF, "active_stores": STORE},
        build_eligibility_rule(settings).days,
    )
