"""Boundary-condition tests with hand-computed expected values."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.compare import collect_rows
from tests.tables import sales_rows, week, write_tables
from tiercast.functions.bitsets import bitset_agg, bitset_block_index, count_above
from tiercast.functions.dates import get_forecast_week, parse_day_first
from tiercast.functions.numeric import stable_sum
from tiercast.plans import structure
from tiercast.settings import Settings


def test_parse_day_first_accepts_only_valid_dates_in_exact_format(spark):
    expected = {"29/2/2012": date(2012, 2, 29), "01/1/1999": date(1999, 1, 1)}
    expected |= dict.fromkeys(
        [
            "29/2/2011",
            "0/1/2012",
            "1/13/2012",
            "001/1/2012",
            "1/1/0000",
            "1/1/2012 ",
            "1/1/+2012",
        ]
    )
    df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(collect_rows(df.select("text", parse_day_first(col("text"))))) == expected
    )


def test_horizon_one_is_first_friday_after_origin(spark):
    origins = [date(2012, 8, 30), date(2012, 8, 31), date(2012, 9, 1)]
    weeks = spark.range(1).select(
        *(get_forecast_week(origin, lit(1)) for origin in origins)
    )
    assert list(weeks.first()) == [week(0), week(1), week(1)]


def test_stable_sum_is_independent_of_partitioning(spark):
    for n_partitions in (1, 7):
        amounts = spark.range(100_000, numPartitions=n_partitions).select(
            (col("id") * 7 / 100).alias("x")
        )
        assert amounts.agg(stable_sum(col("x"))).first()[0] == 349_996_500.0


def test_bitsets_count_distinct_values_across_blocks(spark):
    values = [-(2**63), -65, -64, -1, 0, 0, 62, 63, 63, 64, 2**63 - 1]
    thresholds = [-66, -64, -1, 0, 62, 63, 2**63 - 1]
    df = spark.createDataFrame([(value,) for value in values], "x bigint")
    blocks = df.groupBy(bitset_block_index(df.x).alias("block")).agg(
        bitset_agg(df.x).alias("bits")
    )
    counts = blocks.agg(
        *(
            F.sum(count_above(blocks.bits, blocks.block, lit(threshold)))
            for threshold in thresholds
        )
    ).first()
    assert list(counts) == [
        sum(value > threshold for value in set(values)) for threshold in thresholds
    ]


def test_volume_rank_rounds_to_cents_and_breaks_ties_by_lowest_id(spark, tmp_path):
    sales = (
        sales_rows(10, 1, [50.004])
        + sales_rows(9, 10, [25.0])
        + sales_rows(9, 2, [24.999])
    )
    top_series = structure.top_volume_series(
        spark, write_tables(tmp_path, dept_sales=sales), Settings(top_n=2)
    )
    ranked_ids = [
        row.unique_id
        for row in top_series.orderBy("node_level", "volume_rank").collect()
    ]
    assert ranked_ids == ["Total/10/10_1", "Total/9/9_2", "Total/9", "Total/10"]


@pytest.mark.parametrize(
    "change", [{"horizon": 0}, {"future_origin": week(0)}, {"lower_percentile": 90}]
)
def test_invalid_settings_raise_value_error(change):
    with pytest.raises(ValueError):
        Settings(**change)
