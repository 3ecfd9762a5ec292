"""Input tables of a data directory and the derived views shared by multiple jobs."""

from __future__ import annotations

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from tiercast.functions.numeric import stable_sum, total
from tiercast.operators import panel
from tiercast.operators.dense import build_dense_series, fill_calendar
from tiercast.operators.eligibility import Eligibility
from tiercast.operators.features import (
    DataFrameTransform,
    LagSpec,
    build_design_matrices,
)
from tiercast.operators.hierarchy import CHAIN_HIERARCHY
from tiercast.operators.joins import filter_by_dates
from tiercast.operators.registry import open_hyperparameter_store
from tiercast.session import run_concurrently
from tiercast.settings import DEFAULTS, Settings
from tiercast.sources.inbox import read_lines
from tiercast.sources.outputs import Outputs
from tiercast.sources.result_files import read_flat_result_files
from tiercast.sources.schemas import COVARIATES
from tiercast.sources.scratch import materialize
from tiercast.sources.tables import locate_table, read_table

STORE = ("store",)
LEAF = CHAIN_HIERARCHY.keys
FORECAST_WEEK_KEY = ("round_date", "ds")

# Three inputs also accept a ``folder:<path>`` location: inbox files, result files and a backtest's tuned hyperparameters.
FOLDER_PREFIX = "folder:"


def build_lag_spec(settings: Settings) -> LagSpec:
    season_length = settings.season_length if settings.use_components else None
    corr_bounds = settings.corr_limit, settings.corr_ceiling
    return LagSpec(
        COVARIATES,
        settings.horizon,
        settings.lags,
        *corr_bounds,
        season_length,
        settings.week_end_day,
    )


def build_eligibility_rule(settings: Settings) -> Eligibility:
    return Eligibility(settings.recent_weeks, settings.min_recent_rows)


class Inputs:
    """Lazy views of the input tables. Each table is loaded on first access."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        self._tables: dict[str, DataFrame] = {}

    def location(self, name: str) -> str:
        return self.settings.locations.get(name) or locate_table(
            self.spark, self.data_dir, name
        )

    def table(self, name: str) -> DataFrame:
        """Return the raw input table with the given name."""
        if name not in self._tables:
            location = self.location(name)
            column_mapping = self.settings.headings
            if location.startswith(FOLDER_PREFIX):
                read_folder = {
                    "inbox_lines": read_lines,
                    "run_results": partial(
                        read_flat_result_files, renamed=column_mapping
                    ),
                    "tuned_params": lambda spark, path: open_hyperparameter_store(
                        spark, path
                    ).log.read(),
                }[name]
                self._tables[name] = read_folder(
                    self.spark, location.removeprefix(FOLDER_PREFIX)
                )
            else:
                self._tables[name] = read_table(
                    self.spark, name, location, column_mapping
                )
        return self._tables[name]

    def set_aside_undated(self, outputs: Outputs) -> None:
        """Quarantine and count the sales and feature rows that have no valid date."""
        rejected_dfs = {
            "rejected_dept_sales": panel.get_invalid_date_rows(
                self.table("dept_sales"), self.spellings
            ),
            "rejected_store_features": panel.get_invalid_date_rows(
                self.table("store_features")
            ),
        }
        run_concurrently(
            self.spark,
            *(
                partial(outputs.set_aside, name, df)
                for name, df in rejected_dfs.items()
            ),
        )

    @cached_property
    def spellings(self) -> DataFrame:
        """A DataFrame containing every raw ``week_end`` string in the sales table."""
        return self.table("dept_sales")

    @cached_property
    def sales(self) -> DataFrame:
        """``store, dept, ds, y`` for every sales row with a valid date."""
        return panel.clean_sales(self.table("dept_sales"), self.spellings)

    @cached_property
    def training_sales(self) -> DataFrame:
        return self.sales.filter(col("ds") <= lit(self.settings.backtest_origin))

    @cached_property
    def calendar(self) -> DataFrame:
        """The distinct dates in the sales table."""
        return panel.build_calendar(self.spellings)

    @cached_property
    def covariates(self) -> DataFrame:
        return panel.clean_covariates(self.table("store_features"))

    @cached_property
    def store_weeks(self) -> DataFrame:
        """Covariates and store attributes per store and week."""
        return panel.with_store_attributes(self.covariates, self.table("stores"))

    @cached_property
    def node_series(self) -> DataFrame:
        """Weekly sales at the total, store and leaf levels."""
        return CHAIN_HIERARCHY.series(self.sales).drop("n_rows", "n_values")

    def node_series_on(self, *date_dfs: DataFrame) -> DataFrame:
        """Return ``node_series`` with its row counts, filtered to the given dates."""
        return CHAIN_HIERARCHY.series(filter_by_dates(self.sales, *date_dfs))

    @cached_property
    def store_series(self) -> DataFrame:
        """Weekly sales per store, joined with covariates."""
        return panel.aggregate_weekly_sales(self.sales, *STORE).join(
            self.covariates, ["store", "ds"], "left"
        )

    @cached_property
    def store_panel(self) -> DataFrame:
        """Weekly sales per store, joined with covariates and store attributes."""
        return panel.aggregate_weekly_sales(self.sales, *STORE).join(
            self.store_weeks, ["store", "ds"], "left"
        )

    @cached_property
    def dense_leaves(self) -> DataFrame:
        """One packed series per leaf over the full calendar, with missing weeks zero-filled."""
        return build_dense_series(self.sales, LEAF, self.calendar)

    def store_designs(
        self, origin: date, transform: DataFrameTransform | None = None
    ) -> DataFrame:
        """Build the design matrix for each store and horizon at ``origin``."""
        return build_design_matrices(
            self.store_series, STORE, build_lag_spec(self.settings), origin, transform
        )

    @cached_property
    def leaf_forecasts(self) -> DataFrame:
        deduplicated_df = self.table("leaf_forecasts").dropDuplicates(
            [*LEAF, *FORECAST_WEEK_KEY]
        )
        return deduplicated_df.withColumnRenamed("prediction", "yhat")

    @cached_property
    def store_forecasts(self) -> DataFrame:
        deduplicated_df = self.table("store_forecasts").dropDuplicates(
            [*STORE, *FORECAST_WEEK_KEY]
        )
        return deduplicated_df.select(
            *STORE, *FORECAST_WEEK_KEY, col("prediction").alias("yhat")
        )

    @cached_property
    def total_forecasts(self) -> DataFrame:
        """The total-level forecast per origin and week, summed from its stored additive components."""
        return (
            self.table("total_forecasts")
            .groupBy(*FORECAST_WEEK_KEY)
            .agg(stable_sum(col("prediction")).alias("yhat"))
        )

    @property
    def level_forecasts(self) -> list[DataFrame]:
        """The stored ``yhat`` forecasts for each hierarchy level, ordered from total to leaf."""
        leaf_df = self.leaf_forecasts.select(*LEAF, *FORECAST_WEEK_KEY, "yhat")
        return [self.total_forecasts, self.store_forecasts, leaf_df]


class CountedInputs(Inputs):
    """Inputs for multi-action jobs. Materializes sales row counts by date string and by store in one column-pruned scan."""

    def __init__(
        self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ):
        super().__init__(spark, data_dir, settings)
        grouped_sales = self.table("dept_sales").groupingSets(
            [["week_end"], ["store"]], "week_end", "store"
        )
        counts_df = materialize(
            grouped_sales.agg(count("*").alias("n_rows")), "sales-counts"
        )
        self.spellings = counts_df.filter(col("store").isNull())
        self.store_counts = counts_df.filter(col("store").isNotNull())


class WeeklyLeafInputs:
    """Materialized weekly sales per leaf, with the ``Inputs`` views that can be derived from that aggregate."""

    def __init__(self, sales: DataFrame, settings: Settings):
        self.settings = settings
        self.sums = materialize(
            panel.aggregate_weekly_sales_with_counts(sales, *LEAF), "leaf-weeks"
        )

    @property
    def dense_leaves(self) -> DataFrame:
        mean_sales_df = self.sums.withColumn("y", try_divide("y", "n_values"))
        return fill_calendar(mean_sales_df, LEAF, self.sums.select("ds").distinct())

    def node_series_on(self, *date_dfs: DataFrame) -> DataFrame:
        count_exprs = (F.sum(name).alias(name) for name in ("n_rows", "n_values"))
        return CHAIN_HIERARCHY.rollup(
            filter_by_dates(self.sums, *date_dfs),
            ["ds"],
            total(col("y")).alias("y"),
            *count_exprs,
        )
