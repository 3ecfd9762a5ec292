"""Test that shards are ordered, complete and balanced, even when a hot key accounts for a third of the rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import col, length, when

from tests.llm.corpora import documents, make_edge_case_rows, generate_text
from tiercast.llm.sharding import assign_shards


def collect_in_shard_order(sharded) -> list:
    rows = sorted(sharded.collect(), key=lambda row: (row.shard, row.slot))
    row_counts = Counter(row.shard for row in rows)
    assert [row.slot for row in rows] == [
        slot for shard in sorted(row_counts) for slot in range(row_counts[shard])
    ]
    return rows


def test_splits_hot_key_to_meet_tolerance_in_one_shuffle(spark):
    rows = [
        (i, generate_text(0, 9) if i % 3 == 0 else generate_text(i, i % 17))
        for i in range(3000)
    ]
    sharded = assign_shards(
        documents(spark, rows), 7, tolerance=0.01, part_bytes=10_000
    )
    shard_sizes = Counter()
    for row in collect_in_shard_order(sharded):
        shard_sizes[row.shard] += len(row.text.encode()) + 1
    assert shard_sizes.total() == sum(len(text.encode()) + 1 for _, text in rows)
    assert [shard_sizes[shard] for shard in range(7)] == pytest.approx(
        [shard_sizes.total() / 7] * 7, rel=0.01
    )
    plan = (
        sharded._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    )
    assert plan.count("Exchange") - plan.count("Exchange RoundRobin") == 1


@pytest.mark.parametrize("hot_id", [7, None])
def test_splits_heavily_duplicated_row_across_shards(spark, hot_id):
    rows = [
        (hot_id, generate_text(0, 9)) if i % 3 == 0 else (i, generate_text(i, i % 17))
        for i in range(3000)
    ]
    docs = documents(spark, rows)
    sharded = assign_shards(
        docs, 7, length(docs["text"]), tolerance=0.01, part_bytes=10_000
    )
    sharded_rows = collect_in_shard_order(sharded)
    shard_sizes = Counter()
    for row in sharded_rows:
        shard_sizes[row.shard] += row.size
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert [len(row.text) for row in sharded_rows] == sorted(
        len(text) for _, text in rows
    )
    assert [shard_sizes[shard] for shard in range(7)] == pytest.approx(
        [shard_sizes.total() / 7] * 7, rel=0.01
    )


def test_range_partitions_by_key_with_nulls_first_and_id_tiebreak(spark):
    sort_key = when(col("doc_id") % 7 > 0, col("doc_id") % 5 - 2)
    rows = collect_in_shard_order(
        assign_shards(
            documents(spark, [(i, "word") for i in range(200)]),
            4,
            sort_key,
            tolerance=0,
        )
    )
    assert [row.doc_id for row in rows] == sorted(
        range(200), key=lambda i: (i % 5 if i % 7 else -1, i)
    )
    assert Counter(row.shard for row in rows) == dict.fromkeys(range(4), 50)


@pytest.mark.parametrize(
    "rows",
    [make_edge_case_rows(), [(1, "same")] * 5, []],
    ids=["odd", "repeated", "empty"],
)
def test_assigns_every_row_and_preserves_other_columns(spark, rows):
    docs = documents(spark, rows)
    sharded = assign_shards(docs, 16)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    actual = Counter(
        (row.doc_id, row.text, row.size, row.part)
        for row in collect_in_shard_order(sharded)
    )
    assert actual == Counter(
        (*row[:2], len((row[1] or "").encode()) + 1, "extra") for row in rows
    )
