"""Jobs that reconcile the stored total, store and leaf forecasts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    count_if,
    explode,
    lit,
    try_divide,
)

from tiercast.functions.metrics import wmape
from tiercast.functions.numeric import clip_negative
from tiercast.operators.accuracy import POOLED, score_methods, scorecard, with_actuals
from tiercast.operators.eligibility import Eligibility
from tiercast.operators.hierarchy import CHAIN_HIERARCHY
from tiercast.operators.joins import lookup_join
from tiercast.operators.reconcile import (
    clip_coherently,
    reconcile,
    reconcile_levels,
    standard_methods,
)
from tiercast.plans.inputs import (
    FORECAST_WEEK_KEY,
    LEAF,
    STORE,
    Inputs,
    WeeklyLeafInputs,
    build_eligibility_rule,
)
from tiercast.session import run_concurrently
from tiercast.settings import DEFAULTS, Settings
from tiercast.sources.outputs import Outputs
from tiercast.sources.scratch import materialize

METHODS = standard_methods(CHAIN_HIERARCHY, middle_level="store")
FORECAST_COLUMNS = ("base", *METHODS)

# Errors within this relative tolerance of the minimum are treated as ties.
_TIE = 1e-9


def reconcile_all(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Reconcile the stored forecasts with all five methods and write separate backtest and future outputs."""
    inputs = Inputs(spark, data_dir, settings)
    with Outputs(spark, "reconcile_all", out_dir) as outputs:
        return write_reconciled(
            inputs, inputs.level_forecasts, settings.stored_backtest_origin, outputs
        )


def reconciliation_scorecard(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Score the reconciliation methods on the stored backtest, overall and per level, ranked best first."""
    inputs = Inputs(spark, data_dir, settings)
    origin = settings.stored_backtest_origin
    backtest_dfs = [
        level_df.filter(col("round_date") == lit(origin))
        for level_df in inputs.level_forecasts
    ]
    nodes_df = _build_published_forecasts(
        backtest_dfs,
        _load_forecast_window_sales(inputs, backtest_dfs[-1]),
        build_eligibility_rule(settings),
        origin,
    )
    with Outputs(spark, "reconciliation_scorecard", out_dir) as outputs:
        return write_scorecard(nodes_df, outputs)


def publish_best_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the future forecast from the method with the lowest pooled backtest RMSE, with each node's backtest WMAPE.

    Ties are broken alphabetically, and the unreconciled base is never selected. If no backtest week has actuals, the
    forecast is empty. ``published`` has one directory per origin, which is overwritten when that origin is republished.
    """
    inputs = Inputs(spark, data_dir, settings)
    backtest_origin = settings.stored_backtest_origin
    future_origin = settings.stored_future_origin
    forecast_dfs = inputs.level_forecasts
    nodes_df = _build_published_forecasts(
        forecast_dfs,
        _load_forecast_window_sales(inputs, forecast_dfs[-1]),
        build_eligibility_rule(settings),
        backtest_origin,
    )
    nodes_df = materialize(nodes_df, "reconciled")
    backtest_df = nodes_df.filter(
        (col("round_date") == lit(backtest_origin)) & col("y").isNotNull()
    )
    method_errors_df = (
        score_methods(backtest_df, list(METHODS))
        .filter(col("node_level") == POOLED)
        .drop("node_level")
    )
    rmse_by_method = dict(method_errors_df.select("method", "rmse_k").collect())
    best_method = min(
        (
            method
            for method in rmse_by_method
            if rmse_by_method[method] <= min(rmse_by_method.values()) * (1 + _TIE)
        ),
        default=min(METHODS),
    )

    node_errors_df = backtest_df.groupBy("unique_id").agg(
        wmape(col("y"), col(best_method)).alias("backtest_wmape")
    )
    future_df = nodes_df.filter(
        (col("round_date") == lit(future_origin)) & bool(rmse_by_method)
    ).join(node_errors_df, "unique_id", "left")
    best_method_cols = lit(best_method).alias("method"), col(best_method).alias("yhat")
    published_df = future_df.select(
        "round_date",
        "unique_id",
        "ds",
        "node_level",
        *best_method_cols,
        "backtest_wmape",
    )
    with Outputs(spark, "publish_best_forecast", out_dir) as outputs:
        outputs.csv(
            f"method_errors/{future_origin}",
            method_errors_df.withColumn("adopted", col("method") == best_method),
        )
        return outputs.table(f"published/{future_origin}", published_df)


def stack_levels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Union the unreconciled stored forecasts of all three levels, keyed by hierarchy path ID."""
    return _select_node_columns(
        CHAIN_HIERARCHY.stack(Inputs(spark, data_dir, settings).level_forecasts), "yhat"
    )


def mixed_base_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Combine the forecasts of all three levels. A node with no forecast falls back to the sum of its leaves."""
    return _select_node_columns(
        _reconcile_level_forecasts(Inputs(spark, data_dir, settings)),
        "base",
        "leaf_sum",
        "n_leaves",
        "is_own",
    )


def coherence_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the difference between each store or total forecast and the sum of its child forecasts."""
    parents_df = _reconcile_level_forecasts(Inputs(spark, data_dir, settings)).filter(
        col("n_children").isNotNull()
    )
    gap = col("base") - col("children_sum")
    gaps_df = parents_df.withColumns(
        {"gap": gap, "rel_gap": try_divide(gap, F.abs("base"))}
    )
    return _select_node_columns(
        gaps_df, "n_children", "base", "children_sum", "gap", "rel_gap"
    ).drop("node_level")


def attach_ancestors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join each leaf forecast with its store and total forecasts for the same origin and week."""
    total_df, store_df, leaf_df = Inputs(spark, data_dir, settings).level_forecasts
    with_store_df = lookup_join(
        leaf_df,
        store_df.withColumnRenamed("yhat", "store_yhat"),
        [*STORE, *FORECAST_WEEK_KEY],
    )
    # The aggregated totals have only one row per origin and week, so they are small enough to broadcast.
    with_ancestors_df = with_store_df.join(
        broadcast(total_df.withColumnRenamed("yhat", "total_yhat")),
        [*FORECAST_WEEK_KEY],
        "left",
    )
    return with_ancestors_df.select(
        "round_date",
        CHAIN_HIERARCHY.unique_id(),
        "ds",
        CHAIN_HIERARCHY.parent_id(),
        "yhat",
        "store_yhat",
        "total_yhat",
    )


def reconcile_bottom_up(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up the leaf forecasts to the store and total levels."""
    leaf_df = Inputs(spark, data_dir, settings).leaf_forecasts.fillna(0.0, "yhat")
    return _select_node_columns(
        CHAIN_HIERARCHY.rollup(leaf_df, FORECAST_WEEK_KEY, F.sum("yhat").alias("yhat")),
        "yhat",
    )


def reconcile_top_down(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Disaggregate the total forecast level by level, in proportion to the lower-level forecasts."""
    return _reconcile_with_method(Inputs(spark, data_dir, settings), "top_down")


def reconcile_middle_out(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Keep the store forecasts fixed, roll them up to the total and disaggregate them to the leaves."""
    return _reconcile_with_method(Inputs(spark, data_dir, settings), "middle_out")


def reconcile_mint_ols(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile with MinT OLS, minimizing the sum of squared adjustments across all nodes."""
    return _reconcile_with_method(Inputs(spark, data_dir, settings), "mint_ols")


def reconcile_mint_wls_struct(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile with MinT WLS using structural scaling, which allows larger adjustments for nodes with more leaves."""
    return _reconcile_with_method(
        Inputs(spark, data_dir, settings), "mint_wls_struct", "n_leaves"
    )


def reconcile_non_negative(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile with structural WLS and clip negative forecasts while preserving coherence."""
    method = METHODS["mint_wls_struct"]
    *_, leaf_df = reconcile_levels(
        Inputs(spark, data_dir, settings).level_forecasts,
        CHAIN_HIERARCHY,
        FORECAST_WEEK_KEY,
        [method],
    )
    return _select_node_columns(
        clip_coherently(leaf_df, CHAIN_HIERARCHY, FORECAST_WEEK_KEY, method.name),
        "unclipped",
        "yhat",
    )


def reconcile_and_clip(
    forecast_dfs: Sequence[DataFrame], group_cols: Sequence[str]
) -> DataFrame:
    """Reconcile all nodes and clip the ``FORECAST_COLUMNS`` at 0. Clipping may break coherence for the affected weeks."""
    nodes_df = reconcile(
        forecast_dfs, CHAIN_HIERARCHY, group_cols, list(METHODS.values())
    )
    return nodes_df.select(
        *LEAF,
        *group_cols,
        *(clip_negative(col(name)).alias(name) for name in FORECAST_COLUMNS),
    )


def write_reconciled(
    inputs: Inputs | WeeklyLeafInputs,
    forecast_dfs: Sequence[DataFrame],
    backtest_origin: date,
    outputs: Outputs,
) -> DataFrame:
    """Write ``reconciled_backtest``, ``reconciled_future`` and ``node_counts``; return the backtest and future rows."""
    rule = build_eligibility_rule(inputs.settings)
    series = _load_forecast_window_sales(inputs, forecast_dfs[-1])
    nodes_df = materialize(
        _build_published_forecasts(forecast_dfs, series, rule, backtest_origin),
        "reconciled",
    )
    is_backtest = col("round_date") == lit(backtest_origin)
    run_concurrently(
        outputs.spark,
        lambda: outputs.csv("reconciled_backtest", nodes_df.filter(is_backtest)),
        lambda: outputs.csv("reconciled_future", nodes_df.filter(~is_backtest)),
        lambda: outputs.csv(
            "node_counts",
            _count_nodes_by_origin(
                rule.recent_series(series, nodes_df, CHAIN_HIERARCHY), nodes_df
            ),
        ),
    )
    return nodes_df


def write_scorecard(backtest_df: DataFrame, outputs: Outputs) -> DataFrame:
    return outputs.csv(
        "scorecard", scorecard(backtest_df, FORECAST_COLUMNS, CHAIN_HIERARCHY.levels)
    )


def _load_forecast_window_sales(
    inputs: Inputs | WeeklyLeafInputs, forecast_df: DataFrame
) -> DataFrame:
    """Materialize sales per node for the forecast weeks and the eligibility lookback window in a single scan."""
    date_col = explode(
        array_append(build_eligibility_rule(inputs.settings).recent_days(), col("ds"))
    )
    dates_df = (
        forecast_df.select(*FORECAST_WEEK_KEY).distinct().select(date_col.alias("ds"))
    )
    return materialize(inputs.node_series_on(dates_df), "recent-series")


def _build_published_forecasts(
    forecast_dfs: Sequence[DataFrame],
    series: DataFrame,
    rule: Eligibility,
    backtest_origin: date,
) -> DataFrame:
    """Reconcile the forecasts and join actuals, excluding ineligible leaves from the backtest.

    Upper-level forecasts and actuals still include the excluded leaves.
    """
    *upper_level_dfs, leaf_df = forecast_dfs
    ineligible_df = rule.ineligible(
        series,
        leaf_df.filter(col("round_date") == lit(backtest_origin)),
        CHAIN_HIERARCHY,
    )
    eligible_df = leaf_df.join(ineligible_df, ["round_date", *LEAF], "left_anti")
    nodes_df = reconcile_and_clip([*upper_level_dfs, eligible_df], FORECAST_WEEK_KEY)
    return _select_node_columns(
        with_actuals(
            nodes_df, series, series.filter(CHAIN_HIERARCHY.is_root()), CHAIN_HIERARCHY
        ),
        *FORECAST_COLUMNS,
        "y",
    )


def _count_nodes_by_origin(history_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    """Count nodes with enough recent history and nodes with forecasts per origin. A mismatch suggests missing forecasts."""
    history_nodes_df = (
        history_df.select("round_date", *LEAF)
        .distinct()
        .select("round_date", lit(False).alias("is_forecast"))
    )
    forecast_nodes_df = (
        nodes_df.select("round_date", "unique_id")
        .distinct()
        .select("round_date", lit(True))
    )
    count_exprs = count_if(~col("is_forecast")).alias("history_nodes"), count_if(
        "is_forecast"
    ).alias("forecast_nodes")
    return (
        history_nodes_df.union(forecast_nodes_df)
        .groupBy("round_date")
        .agg(*count_exprs)
    )


def _reconcile_level_forecasts(inputs: Inputs, *methods: str) -> DataFrame:
    return reconcile(
        inputs.level_forecasts,
        CHAIN_HIERARCHY,
        FORECAST_WEEK_KEY,
        [METHODS[name] for name in methods],
    )


def _reconcile_with_method(inputs: Inputs, method: str, *extra_cols: str) -> DataFrame:
    return _select_node_columns(
        _reconcile_level_forecasts(inputs, method).withColumnRenamed(method, "yhat"),
        "base",
        "yhat",
        *extra_cols,
    )


def _select_node_columns(nodes_df: DataFrame, *extra_cols: str) -> DataFrame:
    return nodes_df.select(
        "round_date",
        CHAIN_HIERARCHY.unique_id(),
        "ds",
        CHAIN_HIERARCHY.node_level(),
        *extra_cols,
    )
