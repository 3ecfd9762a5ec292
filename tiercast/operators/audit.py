"""Data quality checks that count the input rows that preparation would reject, alter, duplicate or leave unmatched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from tiercast.functions.bitsets import bitset_agg, bitset_block_index
from tiercast.functions.numeric import or_zero
from tiercast.operators.panel import with_parsed_dates

STORE_TYPES = ("A", "B", "C")


def audit_inputs(sales: DataFrame, features: DataFrame, stores: DataFrame) -> DataFrame:
    """Return one row per ``table_name`` and ``check_name``, with failing (``n_rows``) and total (``table_rows``) counts.

    The tables are pre-aggregated by store and week, and then by store, before they are joined,
    so every join is one-to-one regardless of data skew.
    """
    store_weeks = _sales_by_store_week(sales).join(
        _features_by_store_week(features), ["store", "ds"], "full"
    )
    has_valid_date = col("ds").isNotNull()
    is_holiday = col("is_holiday")
    store_counts = store_weeks.groupBy("store").agg(
        *(
            F.sum(name).alias(name)
            for name in store_weeks.columns
            if name.startswith(("sales_", "feature_"))
        ),
        _sum_if(~has_valid_date, "sales_rows").alias("sales_undated"),
        _sum_if(~has_valid_date, "feature_rows").alias("feature_undated"),
        F.sum(when(has_valid_date, col("sales_rows") - col("sales_leaves"))).alias(
            "repeated"
        ),
        _sum_if(has_valid_date & col("feature_rows").isNull(), "sales_rows").alias(
            "unmatched"
        ),
        F.sum(
            when(is_holiday, col("sales_ordinary")).when(
                ~is_holiday, col("sales_holiday")
            )
        ).alias("conflicts"),
    )
    store_dim = stores.select("store", "store_type", lit(1).alias("store_rows"))
    is_unknown_store = col("store_rows").isNull()
    checks = {
        ("dept_sales", "sales_rows"): {
            "invalid_date": F.sum("sales_undated"),
            "unknown_store": _sum_if(is_unknown_store, "sales_rows"),
            "extra_copy": F.sum("sales_rows") - _count_distinct_rows(sales),
            "null_sales": F.sum("sales_null"),
            "negative_sales": F.sum("sales_negative"),
            "repeated_key": F.sum("repeated"),
            "no_features": F.sum("unmatched"),
            "holiday_conflict": F.sum("conflicts"),
        },
        ("store_features", "feature_rows"): {
            "invalid_date": F.sum("feature_undated"),
            "unknown_store": _sum_if(is_unknown_store, "feature_rows"),
            "extra_copy": F.sum("feature_rows") - _count_distinct_rows(features),
        },
        ("stores", "store_rows"): {
            "unknown_type": _sum_if(
                ~col("store_type").isin(*STORE_TYPES).eqNullSafe(True), "store_rows"
            ),
            "no_sales": _sum_if(col("sales_rows").isNull(), "store_rows"),
        },
    }
    check_results = (
        struct(
            lit(table_name),
            lit(check_name),
            or_zero(failed_count),
            or_zero(F.sum(row_count_col)),
        )
        for (table_name, row_count_col), table_checks in checks.items()
        for check_name, failed_count in table_checks.items()
    )
    report = store_counts.join(store_dim, "store", "full").agg(
        array(*check_results).alias("findings")
    )
    return report.select(inline("findings")).toDF(
        "table_name", "check_name", "n_rows", "table_rows"
    )


def _sum_if(condition: Column, count_col: str) -> Column:
    return F.sum(when(condition, col(count_col)))


def _count_distinct_rows(df: DataFrame) -> Column:
    return df.distinct().agg(count("*")).scalar()


def _sales_by_store_week(sales: DataFrame) -> DataFrame:
    weekly_sales = col("weekly_sales")
    is_holiday = col("is_holiday")
    dept = col("dept")
    aggregations = {
        "sales_rows": count("*"),
        "sales_leaves": bit_count(bitset_agg(dept)),
        "sales_null": count_if(weekly_sales.isNull()),
        "sales_negative": count_if(weekly_sales < 0),
        "sales_holiday": count_if(is_holiday),
        "sales_ordinary": count_if(~is_holiday),
    }
    return (
        with_parsed_dates(sales, keep_invalid=True)
        .groupBy("store", "ds", bitset_block_index(dept))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .groupBy("store", "ds")
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )


def _features_by_store_week(features: DataFrame) -> DataFrame:
    grouped = with_parsed_dates(features, keep_invalid=True).groupBy("store", "ds")
    return grouped.agg(
        count("*").alias("feature_rows"), F.max("is_holiday").alias("is_holiday")
    )
