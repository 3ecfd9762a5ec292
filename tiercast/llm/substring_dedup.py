"""Remove duplicate substrings by counting the Rabin-Karp hashes of all sliding word windows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, size

from tiercast.llm import corpus
from tiercast.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    to_list_array,
    ranges,
    sizes_to_row_indices,
    sum_per_row,
    slice_batches,
)
from tiercast.llm.repeats import CHUNK_BYTES, Fingerprints, RepeatCounter, Repeats
from tiercast.llm.words import rabin_karp, split_words
from tiercast.sources.scratch import materialize

WINDOW_WORDS = 35

# Two unrelated odd multipliers give two independent hashes per window.
_HASH_BASES = (0xD1342543DE82EF95, 0xAF251AF3B0F025B5)
_INTERVALS_SCHEMA = "removed array<struct<start: long, end: long>>"


def repeated_intervals(
    docs: DataFrame, window: int = WINDOW_WORDS, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash`` and ``removed``, the merged intervals covered by duplicate windows.

    A window is ``window`` consecutive words, without normalisation. It is a duplicate if the same sequence occurs
    elsewhere in any document, including its own. Intervals are 0-based word offsets with an exclusive ``end``. Windows
    are compared by a 64-bit hash within buckets of about a million, so the false positive rate is about one in 10**13
    at any corpus size.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    counter = RepeatCounter(
        partial(_hash_windows, window),
        partial(_merge_windows, window),
        _INTERVALS_SCHEMA,
    )
    return counter.apply(docs, chunk_bytes)


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove every occurrence of a duplicate window and its trailing whitespace, preserving all other bytes.

    Output columns are ``doc_id``, the remaining ``text``, the original ``n_words``, ``n_removed`` and the ``removed``
    intervals. Duplicates are detected on the input only, not again after removal. Texts shorter than a window are
    unchanged, and null texts become empty. Ids may be null or non-unique and do not affect detection; the windows of
    duplicate rows count as duplicates.
    """
    intervals = (
        repeated_intervals(docs, window, chunk_bytes)
        .filter(size("removed") > 0)
        .distinct()
    )
    intervals = materialize(
        intervals.toDF("cut_id", "cut_hash", "removed"), "removal-intervals"
    )
    texts = docs.select(corpus.doc_id(), corpus.text_hash(), corpus.text_or_empty())
    join_condition = col("doc_id").eqNullSafe(col("cut_id")) & (
        col("text_hash") == col("cut_hash")
    )
    removed = coalesce("removed", array()).alias("removed")
    joined = texts.join(intervals, join_condition, "left").select(
        "doc_id", "text", removed
    )
    return joined.mapInArrow(
        _remove_intervals,
        f"doc_id long, text string, n_words long, n_removed long, {_INTERVALS_SCHEMA}",
    )


def _hash_windows(window: int, texts: pa.Array) -> Fingerprints:
    words = split_words(texts)
    window_counts = np.maximum(words.counts - window + 1, 0)
    hashes = words.hashes()
    starts = ranges(words.bounds[:-1], window_counts)
    return Fingerprints(
        *(rabin_karp(hashes, starts, starts + window, base) for base in _HASH_BASES),
        window_counts,
    )


def _merge_windows(window: int, repeats: Repeats) -> dict[str, pa.Array]:
    row_idx = np.searchsorted(repeats.bounds, repeats.positions, "right") - 1
    starts = repeats.positions - repeats.bounds[row_idx]
    is_interval_start = np.ones(len(starts), bool)
    is_interval_start[1:] = (np.diff(row_idx) > 0) | (np.diff(starts) > window)
    intervals = pa.StructArray.from_arrays(
        [starts[is_interval_start], starts[np.roll(is_interval_start, -1)] + window],
        ["start", "end"],
    )
    return {
        "removed": to_list_array(
            intervals,
            np.searchsorted(row_idx[is_interval_start], np.arange(len(repeats.bounds))),
        )
    }


def _remove_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, text_offsets = flatten_bytes(batch["text"])
        words = split_words(batch["text"])
        interval_counts = batch["removed"].value_lengths().to_numpy()
        row_idx, interval_offsets = sizes_to_row_indices(
            interval_counts
        ), sizes_to_offsets(interval_counts)
        start_word, end_word = (
            words.bounds[row_idx] + field.to_numpy()
            for field in batch["removed"].flatten().flatten()
        )
        byte_starts = words.starts[start_word]
        byte_lengths = (
            np.minimum(
                np.append(words.starts, len(data))[end_word], text_offsets[row_idx + 1]
            )
            - byte_starts
        )
        deduped_text = to_binary_array(
            np.delete(data, ranges(byte_starts, byte_lengths)),
            text_offsets - sizes_to_offsets(byte_lengths)[interval_offsets],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": deduped_text.view(pa.string()),
                "n_words": words.counts,
                "n_removed": sum_per_row(end_word - start_word, interval_offsets),
                "removed": batch["removed"],
            }
        )
