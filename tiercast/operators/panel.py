"""Build the cleaned panel from the raw sales, covariate and store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from tiercast.functions.dates import parse_day_first
from tiercast.functions.numeric import clip_negative, total
from tiercast.operators.hierarchy import CHAIN_HIERARCHY
from tiercast.operators.joins import lookup_join, salted_lookup_join
from tiercast.sources.schemas import COVARIATES, MARKDOWNS, STORE_ATTRIBUTES

PANEL_COLUMNS = (
    "ds",
    "series_key",
    "store",
    "dept",
    "y",
    *COVARIATES,
    *STORE_ATTRIBUTES,
)

# Ordinal size class by store type. All other types default to the smallest class.
SIZE_CLASSES = {"A": 3.0, "B": 2.0}
SMALLEST_SIZE_CLASS = 1.0


def with_parsed_dates(
    raw: DataFrame, keep_invalid: bool = False, spellings: DataFrame | None = None
) -> DataFrame:
    """Replace the ``week_end`` string with the date ``ds``. Invalid dates are dropped, or null if ``keep_invalid``.

    Parsing costs several times as much as scanning, and a table has only a few hundred distinct date strings.
    Batch input is therefore joined to a lookup of its valid date strings; each date has at most four, which
    bounds the broadcast size. Pass a smaller table with all the date strings as ``spellings`` to avoid an
    extra scan of ``raw``.
    """
    if not raw.isStreaming:
        how = "left" if keep_invalid else "inner"
        return raw.join(
            broadcast(_build_date_lookup(spellings or raw)), "week_end", how
        ).drop("week_end")
    parsed = (
        raw.withColumn("ds", parse_day_first(col("week_end")))
        if keep_invalid
        else _parse_valid_dates(raw)
    )
    return parsed.drop("week_end")


def get_invalid_date_rows(
    raw: DataFrame, spellings: DataFrame | None = None
) -> DataFrame:
    """Return the rows that ``with_parsed_dates`` drops for having an invalid date."""
    return raw.join(
        broadcast(_build_date_lookup(spellings or raw)), "week_end", "left_anti"
    ).select(*raw.columns)


def build_calendar(raw: DataFrame) -> DataFrame:
    """Return the distinct valid dates ``ds`` in a raw table."""
    return _build_date_lookup(raw).select("ds").distinct()


def _build_date_lookup(raw: DataFrame) -> DataFrame:
    return _parse_valid_dates(raw.select("week_end").distinct())


def _parse_valid_dates(df: DataFrame) -> DataFrame:
    # The explode prevents predicate pushdown below the distinct and stops the filter from re-parsing the date.
    parsed_date = explode(array(parse_day_first(col("week_end"))))
    return df.withColumn("ds", parsed_date).filter(col("ds").isNotNull())


def clean_sales(raw: DataFrame, spellings: DataFrame | None = None) -> DataFrame:
    """Return sales rows with valid dates and the amount as ``y``, clipping net returns to 0 and preserving nulls."""
    parsed = with_parsed_dates(raw, spellings=spellings)
    return parsed.withColumn("y", clip_negative(col("weekly_sales"))).drop(
        "weekly_sales", "is_holiday"
    )


def aggregate_weekly_sales(sales: DataFrame, *keys: str) -> DataFrame:
    """Sum ``y`` by ``keys`` and week. Duplicates are included, nulls count as 0, and gaps are not filled."""
    return sales.groupBy(*keys, "ds").agg(total(col("y")).alias("y"))


def aggregate_weekly_sales_with_counts(sales: DataFrame, *keys: str) -> DataFrame:
    """Like ``aggregate_weekly_sales``, but with the row count ``n_rows`` and the non-null count ``n_values``."""
    counts = count("*").alias("n_rows"), count("y").alias("n_values")
    return sales.groupBy(*keys, "ds").agg(total(col("y")).alias("y"), *counts)


def clean_covariates(raw: DataFrame) -> DataFrame:
    """Deduplicate covariates by store and week, filling null markdowns and holiday flags with 0."""
    weekly = (
        with_parsed_dates(raw)
        .dropDuplicates(["store", "ds"])
        .fillna(0.0, list(MARKDOWNS))
    )
    holiday_flag = when(col("is_holiday"), 1.0).otherwise(0.0)
    return weekly.withColumn("is_holiday", holiday_flag).select(
        "store", "ds", *COVARIATES
    )


def encode_stores(stores: DataFrame) -> DataFrame:
    """Encode store attributes as numeric features."""
    size_classes = (
        when(col("store_type") == name, rank) for name, rank in SIZE_CLASSES.items()
    )
    size_type = coalesce(*size_classes, lit(SMALLEST_SIZE_CLASS))
    return stores.select(
        "store", col("store_size").cast("double"), size_type.alias("size_type")
    )


def with_store_attributes(covariates: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the encoded store attributes, which are null for stores missing from ``stores``."""
    return covariates.join(encode_stores(stores), "store", "left")


def enrich_sales(
    sales: DataFrame, store_weeks: DataFrame, skewed_stores: DataFrame | None = None
) -> DataFrame:
    """Left-join ``sales`` to ``store_weeks`` on store and week, and add the series key.

    If ``sales`` may contain many duplicate rows, pass the output of ``joins.find_skewed_keys`` as ``skewed_stores``.
    """
    if skewed_stores is None:
        joined = lookup_join(sales, store_weeks, ["store", "ds"])
    else:
        joined = salted_lookup_join(sales, store_weeks, ["store", "ds"], skewed_stores)
    return joined.withColumn("series_key", CHAIN_HIERARCHY.series_key())
