"""Test that results are unchanged when Spark recomputes part of a shuffle, as it does after executor loss."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tiercast.llm.sharding import assign_shards
from tiercast.llm.substring_dedup import repeated_intervals


def unregister_alternate_map_outputs(spark: SparkSession) -> int:
    """Unregister every other map output of each shuffle and return the number removed."""
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().shuffleServerId()
    shuffles = tracker.shuffleStatuses().values().toList().iterator()
    n_removed = 0
    while shuffles.hasNext():
        shuffle = shuffles.next()
        n_before = shuffle.numAvailableMapOutputs()
        for map_index in range(0, len(shuffle.mapStatuses()), 2):
            shuffle.removeMapOutput(map_index, block_manager_id)
        n_removed += n_before - shuffle.numAvailableMapOutputs()
    tracker.incrementEpoch()
    return n_removed


def randomize_row_order(docs: DataFrame) -> DataFrame:
    return docs.repartition(4, "doc_id").sortWithinPartitions(
        expr("reflect('java.lang.Math', 'random')")
    )


@pytest.mark.parametrize(
    "operator",
    [
        pytest.param(
            lambda docs: repeated_intervals(docs, chunk_bytes=40_000),
            id="repeated_intervals",
        ),
        pytest.param(
            lambda docs: assign_shards(docs, 5).select(
                "doc_id", "size", "shard", "slot"
            ),
            id="shards",
        ),
    ],
)
def test_results_are_unchanged_after_partial_shuffle_recomputation(spark, operator):
    rows = [
        (
            i,
            f"{generate_text(i, 150)} {generate_text(1000 + i % 90, 40)} {generate_text(2000 + i, i % 50)}",
        )
        for i in range(300)
    ]
    result = operator(
        randomize_row_order(documents(spark, [*rows, *make_edge_case_rows()]))
    )
    baseline = sorted(result.collect(), key=repr)
    assert unregister_alternate_map_outputs(spark) > 0
    assert sorted(result.collect(), key=repr) == baseline
