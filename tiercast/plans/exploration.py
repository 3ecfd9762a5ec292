"""Jobs that profile the series and return the data for standard diagnostic plots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tiercast.operators import correlation, distribution, windows
from tiercast.operators.autoregression import stationarity
from tiercast.operators.hierarchy import CHAIN_HIERARCHY, ROOT_ID, STORE_HIERARCHY
from tiercast.operators.series import pack_series, pack_by_feature
from tiercast.plans.inputs import STORE, Inputs
from tiercast.settings import DEFAULTS, Settings
from tiercast.sources.outputs import Outputs
from tiercast.sources.schemas import COVARIATES
from tiercast.sources.scratch import materialize

NODE = CHAIN_HIERARCHY.keys


def explore_panel(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write all diagnostics for the total and the ``top_n`` stores and leaves; return the total's outlier weeks."""
    inputs = Inputs(spark, data_dir, settings)
    top_series = CHAIN_HIERARCHY.series_of(
        inputs.sales, CHAIN_HIERARCHY.top_by_volume(inputs.sales, settings.top_n)
    )
    enriched = materialize(
        top_series.join(inputs.store_weeks, ["store", "ds"], "left"), "explored-series"
    )
    series = enriched.select(*NODE, "ds", "y")
    non_root_series = enriched.filter(~CHAIN_HIERARCHY.is_root())
    root_series = series.filter(CHAIN_HIERARCHY.is_root())
    lags = settings.lags
    threshold = settings.corr_limit
    diagnostics = {
        "series": enriched,
        "rolling_statistics": windows.with_rolling_stats(
            series, NODE, settings.rolling_window
        ),
        "stationarity": stationarity(series, NODE),
        "sales_histograms": distribution.histogram(
            pack_series(series, NODE), NODE, settings.histogram_bins
        ),
        "outliers": distribution.outliers(series, NODE, settings.outlier_z),
        "autocorrelations": correlation.autocorrelation(
            series, NODE, settings.max_acf_lag
        ),
        "partial_autocorrelations": correlation.partial_autocorrelation(
            series, NODE, settings.max_acf_lag
        ),
        "changes": windows.with_changes(root_series, NODE),
        "change_correlations": correlation.change_correlations(
            root_series, NODE, lags, threshold
        ),
        "correlation_matrices": correlation.correlation_pairs(
            non_root_series, NODE, COVARIATES, lags
        ),
        "persistent_correlates": correlation.find_correlated_columns(
            non_root_series, NODE, COVARIATES, lags, threshold
        ),
        "lead_profiles": correlation.lead_correlations(non_root_series, NODE, lags),
    }
    tables = {name: CHAIN_HIERARCHY.named(df) for name, df in diagnostics.items()}
    tables["covariate_histograms"] = _compute_store_histograms(
        non_root_series.filter(~CHAIN_HIERARCHY.is_leaf()), settings
    )
    with Outputs(spark, "explore_panel", out_dir) as outputs:
        outliers = outputs.tables(tables)["outliers"]
    return outliers.filter(col("unique_id") == ROOT_ID).drop("unique_id")


def diff_pct_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute every node's absolute and relative change from one week with sales to the next."""
    return CHAIN_HIERARCHY.named(
        windows.with_changes(Inputs(spark, data_dir, settings).node_series, NODE)
    )


def rolling_mean_std(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute every node's rolling mean and standard deviation over a trailing window."""
    series = Inputs(spark, data_dir, settings).node_series
    return CHAIN_HIERARCHY.named(
        windows.with_rolling_stats(series, NODE, settings.rolling_window)
    )


def seasonal_decompose(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose every node's sales into trend, yearly seasonality and residual."""
    series = Inputs(spark, data_dir, settings).node_series
    return CHAIN_HIERARCHY.named(
        windows.with_seasonal_decomposition(series, NODE, settings.season_length)
    )


def lead_targets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the following weeks' sales as lead columns for every store and leaf."""
    series = Inputs(spark, data_dir, settings).node_series.filter(
        ~CHAIN_HIERARCHY.is_root()
    )
    return CHAIN_HIERARCHY.named(windows.with_leads(series, NODE, settings.lags))


def zscore_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the weeks in which a node's sales are more than ``outlier_z`` standard deviations from its mean."""
    return CHAIN_HIERARCHY.named(
        distribution.outliers(
            Inputs(spark, data_dir, settings).node_series, NODE, settings.outlier_z
        )
    )


def sales_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute a histogram of every node's weekly sales."""
    series = Inputs(spark, data_dir, settings).node_series
    return CHAIN_HIERARCHY.named(
        distribution.histogram(pack_series(series, NODE), NODE, settings.histogram_bins)
    )


def covariate_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute histograms of every store's sales and of each of its covariates."""
    return _compute_store_histograms(
        Inputs(spark, data_dir, settings).store_series, settings
    )


def approx_sales_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate percentiles of weekly department sales per store and for the chain, in one pass."""
    percentiles = sorted({*settings.percentiles, 50})
    sales = Inputs(spark, data_dir, settings).sales
    return STORE_HIERARCHY.named(
        distribution.sketch_percentiles(sales, STORE_HIERARCHY, percentiles)
    )


def adf_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test every node's sales for stationarity."""
    return CHAIN_HIERARCHY.named(
        stationarity(Inputs(spark, data_dir, settings).node_series, NODE)
    )


def acf(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Compute every node's autocorrelation, with a 95% confidence band."""
    series = Inputs(spark, data_dir, settings).node_series
    return CHAIN_HIERARCHY.named(
        correlation.autocorrelation(series, NODE, settings.max_acf_lag)
    )


def pacf(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute every node's partial autocorrelation, which shows how many lags a model needs."""
    series = Inputs(spark, data_dir, settings).node_series
    return CHAIN_HIERARCHY.named(
        correlation.partial_autocorrelation(series, NODE, settings.max_acf_lag)
    )


def lead_correlation_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Correlate every node's sales with its own sales in each of the following weeks."""
    return CHAIN_HIERARCHY.named(
        correlation.lead_correlations(
            Inputs(spark, data_dir, settings).node_series, NODE, settings.lags
        )
    )


def change_lag_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the current and lagged week-on-week changes that correlate with a node's sales."""
    series = Inputs(spark, data_dir, settings).node_series
    return CHAIN_HIERARCHY.named(
        correlation.change_correlations(
            series, NODE, settings.lags, settings.corr_limit
        )
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise correlations of sales, future sales and covariates for every store and leaf."""
    series, covariates = _load_series_and_covariates(Inputs(spark, data_dir, settings))
    return CHAIN_HIERARCHY.named(
        correlation.correlation_pairs(
            series, NODE, COVARIATES, settings.lags, covariates
        )
    )


def persistent_correlates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find, per store and leaf, the columns that correlate with current sales and with sales at every lead."""
    series, covariates = _load_series_and_covariates(Inputs(spark, data_dir, settings))
    lags = settings.lags
    threshold = settings.corr_limit
    return CHAIN_HIERARCHY.named(
        correlation.find_correlated_columns(
            series, NODE, COVARIATES, lags, threshold, covariates
        )
    )


def _load_series_and_covariates(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs.node_series.filter(~CHAIN_HIERARCHY.is_root()), inputs.covariates


def _compute_store_histograms(store_series: DataFrame, settings: Settings) -> DataFrame:
    packed_features = pack_by_feature(store_series, STORE, ["y", *COVARIATES])
    return distribution.histogram(
        packed_features, [*STORE, "feature"], settings.histogram_bins
    )
