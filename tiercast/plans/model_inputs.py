"""Jobs that expose the training features and validation folds of the store models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline, lit

from tiercast.operators import features, folds
from tiercast.operators.hierarchy import CHAIN_HIERARCHY
from tiercast.operators.panel import aggregate_weekly_sales
from tiercast.operators.series import pack_by_feature
from tiercast.plans.inputs import STORE, Inputs, build_lag_spec
from tiercast.settings import DEFAULTS, Settings
from tiercast.sources.outputs import Outputs
from tiercast.sources.schemas import COVARIATES, STORE_ATTRIBUTES
from tiercast.sources.scratch import materialize


def drop_constant_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Identify the features that are constant in each store's training data and write that data without them."""
    training_df = _filter_training_rows(
        Inputs(spark, data_dir, settings).store_panel, settings
    )
    feature_series_df = pack_by_feature(
        training_df, STORE, ["y", *COVARIATES, *STORE_ATTRIBUTES]
    )
    flagged_df = materialize(
        features.with_non_constant_flag(feature_series_df), "store-features"
    )
    is_target = col("feature") == "y"
    values_df = flagged_df.filter(is_target | col("kept")).select(
        *STORE, "feature", inline(arrays_zip("ds", "y"))
    )
    with Outputs(spark, "drop_constant_features", out_dir) as outputs:
        outputs.table("store_weeks", values_df.withColumnRenamed("y", "value"))
    return flagged_df.filter(~is_target).select(*STORE, "feature", "n_distinct", "kept")


def standard_scale(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Standardize each store's sales and covariates using training statistics, and include the inverse transform."""
    series = pack_by_feature(
        Inputs(spark, data_dir, settings).store_series, STORE, ["y", *COVARIATES]
    )
    scaled_df = features.standardize(
        series, [*STORE, "feature"], settings.backtest_origin
    )
    restored_col = features.unscale(col("scaled")).alias("restored")
    return scaled_df.select(
        *STORE, "ds", "feature", "is_train", "center", "spread", "scaled", restored_col
    )


def horizon_lag_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the most recent lag features available at forecast time for each store, week and horizon."""
    series = _filter_training_rows(
        Inputs(spark, data_dir, settings).store_series, settings
    )
    return features.build_horizon_lags(
        series, STORE, COVARIATES, settings.horizon, settings.lags
    )


def select_lag_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select lag features per store and horizon whose absolute correlation with sales is within the configured bounds."""
    series = Inputs(spark, data_dir, settings).store_series
    selected_df = features.select_lags(
        series, STORE, build_lag_spec(settings), settings.backtest_origin
    )
    return selected_df.select(*STORE, "horizon", inline("selected")).drop(
        "source", "lag"
    )


def design_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the training rows and the prediction row from the selected features for each store and horizon."""
    return features.explode_design_matrices(
        Inputs(spark, data_dir, settings).store_designs(settings.backtest_origin), STORE
    )


def time_series_cv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build walk-forward validation folds for each store and horizon, in both gap and block mode."""
    series = aggregate_weekly_sales(
        Inputs(spark, data_dir, settings).training_sales, *STORE
    )
    return folds.forward_fold_dates(
        series, STORE, settings.horizon, settings.lags, settings.n_folds
    )


def expanding_window_cv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build rolling-origin folds with an expanding training window for each node and horizon."""
    series = CHAIN_HIERARCHY.series(Inputs(spark, data_dir, settings).training_sales)
    folds_df = folds.expanding_folds(series, CHAIN_HIERARCHY.keys, settings.horizon)
    return folds_df.select(
        CHAIN_HIERARCHY.unique_id(),
        "horizon",
        "fold",
        "n_train",
        col("ds").alias("train_end"),
        "test_ds",
    )


def _filter_training_rows(series: DataFrame, settings: Settings) -> DataFrame:
    return series.filter(col("ds") <= lit(settings.backtest_origin))
