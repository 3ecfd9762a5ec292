"""Range-partition a corpus into shards of equal byte size using histogram sort (Kale and Krishnan, 1993).

Candidate boundaries (*probes*) are sent to all partitions, which count the exact bytes between them. Ranges that
contain a shard boundary are refined until every boundary is within tolerance. The full rows are then shuffled only
once.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    floor,
    lit,
    lpad,
    monotonically_increasing_id,
    octet_length,
    row_number,
    unhex,
)

from tiercast.llm import corpus
from tiercast.llm.arrays import flatten_bytes
from tiercast.sources.scratch import materialize

PART_BYTES = 32 << 20

# Sort key widths for (key, doc_id) and for (key, doc_id, row id).
_KEY_BYTES, _NUMBERED_KEY_BYTES = 16, 24
_PROBES_PER_RANGE = 32
# Bound the histogram collected to the driver. More ranges get fewer probes each; a larger corpus gets larger partitions.
_PROBES_AT_ONCE, _MAX_PARTS = 400_000, 100_000


class _KeyRange(NamedTuple):
    """A histogram bucket: the min and max sort key between two probes, with byte and row counts."""

    low: int
    high: int
    n_bytes: int
    n_rows: int


class _SplitPoints(NamedTuple):
    """One splitter per target, the row count below each, and whether all are within tolerance."""

    splitters: list[bytes]
    rows_below: list[int]
    close_enough: bool


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: Column | None = None,
    tolerance: float = 0.005,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns to ``docs``, replacing any existing columns with those names.

    A row's size is its text's UTF-8 byte length plus 1. Shards are contiguous ranges of the integer ``key``, nulls
    first, and ``slot`` is the row's 0-based position in its shard. The default key is a text hash, which randomises the
    order and keeps identical texts adjacent. Ties are broken by ``doc_id`` and then arbitrarily, so a skewed key can be
    split across shards. Each shard is within ``tolerance`` of the mean size, or within the largest row's size if that
    is greater. With fewer rows than shards, some shards are empty.

    Each shard is sorted in partitions of about ``part_bytes``, so no task has to hold a whole shard.
    """
    if n_shards < 1 or tolerance < 0:
        raise ValueError(
            "there must be at least one shard, and the tolerance cannot be negative"
        )
    sort_key = concat(
        _to_sortable_bytes(corpus.text_hash() if key is None else key),
        _to_sortable_bytes(corpus.doc_id()),
    )
    part_col = corpus.make_unique_column_name(docs, "part")
    sort_col = corpus.make_unique_column_name(docs, "sort_key")
    row_size = octet_length(corpus.text_or_empty()).cast("long") + 1
    keyed_docs = docs.withColumn(sort_col, sort_key)
    key_and_size = [col(sort_col).alias("key"), row_size.alias("size")]
    keys = materialize(keyed_docs.select(key_and_size), "shard-keys")
    total_bytes, max_row_bytes = (
        value or 0 for value in keys.agg(F.sum("size"), F.max("size")).first()
    )

    parts_per_shard = max(
        math.ceil(min(total_bytes / part_bytes, _MAX_PARTS) / n_shards), 1
    )
    n_parts = n_shards * parts_per_shard
    targets = [total_bytes * part_id / n_parts for part_id in range(1, n_parts)]
    tolerance_bytes = (
        max(min(tolerance * total_bytes / n_shards, part_bytes / 4), max_row_bytes) / 2
    )
    split_points = _find_splitters(keys, _KEY_BYTES, targets, tolerance_bytes)
    if not split_points.close_enough:
        # Only duplicate sort keys prevent convergence. Add a row id tiebreaker, materialized to be stable across passes.
        unique_key = concat(sort_col, _to_sortable_bytes(monotonically_increasing_id()))
        keyed_docs = materialize(
            keyed_docs.withColumn(sort_col, unique_key), "numbered-rows"
        )
        split_points = _find_splitters(
            keyed_docs.select(key_and_size),
            _NUMBERED_KEY_BYTES,
            targets,
            tolerance_bytes,
        )

    part_starts = [0, *split_points.rows_below]
    slot_offsets = [
        start - part_starts[i - i % parts_per_shard]
        for i, start in enumerate(part_starts)
    ]
    bucketed_docs = keyed_docs.withColumn(
        part_col, _bucketize_key(split_points.splitters, col(sort_col))
    )
    slot_offset = corpus.constant(slot_offsets, "array<long>")[col(part_col)]
    shard_columns = {
        "size": row_size,
        "shard": floor(col(part_col) / parts_per_shard).cast("int"),
        "slot": slot_offset
        + row_number().over(Window.partitionBy(part_col).orderBy(sort_col))
        - 1,
    }
    return (
        bucketed_docs.repartitionById(n_parts, part_col)
        .withColumns(shard_columns)
        .drop(part_col, sort_col)
    )


def _find_splitters(
    keys: DataFrame, key_width: int, targets: Sequence[float], tolerance_bytes: float
) -> _SplitPoints:
    """Find a split key for each cumulative byte target, within ``tolerance_bytes`` if duplicate keys allow."""
    histogram = _compute_key_histogram(keys, [])
    while True:
        cumulative_bytes = [0, *accumulate(bucket.n_bytes for bucket in histogram)]
        split_indices = [
            _find_nearest_index(cumulative_bytes, target) for target in targets
        ]
        missed_targets = (
            target
            for target, i in zip(targets, split_indices)
            if abs(cumulative_bytes[i] - target) > tolerance_bytes
        )
        buckets_to_refine = {
            histogram[bisect_right(cumulative_bytes, target) - 1]
            for target in missed_targets
        }
        n_steps = min(
            _PROBES_PER_RANGE, _PROBES_AT_ONCE // (len(buckets_to_refine) + 1) + 2
        )
        splittable = (
            bucket for bucket in buckets_to_refine if bucket.low < bucket.high
        )
        probes = {
            probe.to_bytes(key_width)
            for bucket in splittable
            for probe in _generate_probes(bucket, n_steps)
        }
        edges = [0, *(min(bucket.high + 1, 256**key_width - 1) for bucket in histogram)]
        splitters = [edges[i].to_bytes(key_width) for i in split_indices]
        if not probes:
            cumulative_rows = [0, *accumulate(bucket.n_rows for bucket in histogram)]
            return _SplitPoints(
                splitters,
                [cumulative_rows[i] for i in split_indices],
                not buckets_to_refine,
            )
        histogram = _compute_key_histogram(keys, sorted(probes.union(splitters)))


def _generate_probes(bucket: _KeyRange, n_steps: int) -> list[int]:
    """Return evenly spaced probes from the bucket's min to its max key, so that it is split at least once."""
    return [
        bucket.low + (bucket.high - bucket.low) * step // n_steps
        for step in range(n_steps + 1)
    ]


def _compute_key_histogram(keys: DataFrame, probes: Sequence[bytes]) -> list[_KeyRange]:
    """Return the non-empty buckets between the probes in key order, at most ``len(probes) + 1`` of them."""
    grouped = keys.groupBy(_bucketize_key(probes, col("key")).alias("number"))
    bucket_rows = grouped.agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*")
    ).collect()
    return sorted(
        _KeyRange(int.from_bytes(low), int.from_bytes(high), *totals)
        for _, low, high, *totals in bucket_rows
    )


def _find_nearest_index(sorted_values: Sequence[int], target: float) -> int:
    upper = min(bisect_left(sorted_values, target), len(sorted_values) - 1)
    return (
        upper - 1
        if upper and target - sorted_values[upper - 1] <= sorted_values[upper] - target
        else upper
    )


def _bucketize_key(probes: Sequence[bytes], key: Column) -> Column:
    """Return the bucket index of ``key``: the number of sorted ``probes`` less than or equal to it."""
    if not probes:
        return lit(0)
    boundaries = np.array(probes, f"S{len(probes[0])}")

    @arrow_udf("int")
    def find_bucket(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                boundaries, flatten_bytes(keys)[0].view(boundaries.dtype), "right"
            ),
            pa.int32(),
        )

    return find_bucket(key)


def _to_sortable_bytes(value: Column) -> Column:
    """Encode a signed integer as eight order-preserving bytes, treating null as the minimum value."""
    unsigned = coalesce(value.cast("long").bitwiseXOR(lit(-(1 << 63))), lit(0))
    return unhex(lpad(F.hex(unsigned), 16, "0"))
