"""Assign topics to unlabelled documents across languages, using spherical k-means on hashed word vectors."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, collect_list, posexplode, sort_array, struct

from tiercast.llm import corpus
from tiercast.llm.arrays import (
    to_list_array,
    sizes_to_row_indices,
    slice_batches,
    sorted_unique_per_row,
)
from tiercast.llm.words import ASCII_LOWER, split_words
from tiercast.sources.scratch import materialize

_DIMENSIONS = 64
_ITERATIONS = 10


def with_topics(texts: DataFrame, n_topics: int, seed: int = 0) -> DataFrame:
    """Replace ``text`` with ``n_words`` and ``topic``, a cluster id below ``n_topics``. Requires a ``lang`` column.

    Each text is vectorized by signed feature hashing of its distinct words. The component along its language's mean
    vector is removed, as texts would otherwise cluster by language. The model is fitted on all rows, and texts without
    words get a null topic.
    """
    passthrough_ddl = texts.drop("text").schema.toDDL()
    schema = f"{passthrough_ddl}, n_words long, vector array<float>"
    vectors = materialize(texts.mapInArrow(_vectorize_texts, schema), "word-vectors")
    language_means = corpus.broadcast_if_small(
        materialize(_compute_language_means(vectors), "language-means")
    )
    points = vectors.join(language_means, col("lang").eqNullSafe(col("mean_of"))).drop(
        "mean_of"
    )

    centres = np.random.default_rng(seed).standard_normal((n_topics, _DIMENSIONS))
    for _ in range(_ITERATIONS):
        partial_sums = points.select("vector", "mean").mapInArrow(
            partial(_sum_by_topic, centres.copy()), "cell long, sum double"
        )
        # Round so that floating-point summation order does not affect the result. Empty clusters keep their centres.
        for flat_index, total in partial_sums.groupBy("cell").sum("sum").collect():
            centres.flat[flat_index] = round(total, 6)

    def assign_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topics = pa.array(
                _find_nearest_centroids(_compute_residuals(batch), centres),
                mask=batch["n_words"].to_numpy() == 0,
            )
            yield batch.drop_columns(["vector", "mean"]).append_column("topic", topics)

    return points.mapInArrow(
        assign_topics, f"{passthrough_ddl}, n_words long, topic long"
    )


def _vectorize_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"], ASCII_LOWER)
        hashes, offsets = sorted_unique_per_row(
            words.hashes().view(np.int64), words.bounds
        )
        flat_indices = (
            sizes_to_row_indices(np.diff(offsets)) * _DIMENSIONS + hashes % _DIMENSIONS
        )
        vectors = np.bincount(
            flat_indices, np.sign(hashes), batch.num_rows * _DIMENSIONS
        ).reshape(-1, _DIMENSIONS)
        unit_vectors = to_list_array(
            _l2_normalize(vectors).astype(np.float32).ravel(),
            np.arange(batch.num_rows + 1) * _DIMENSIONS,
        )
        passthrough = batch.drop_columns("text")
        yield passthrough.append_column(
            "n_words", pa.array(words.counts)
        ).append_column("vector", unit_vectors)


def _compute_language_means(vectors: DataFrame) -> DataFrame:
    elements = vectors.select(col("lang").alias("mean_of"), posexplode("vector"))
    means = elements.groupBy("mean_of", "pos").agg(avg("col").alias("mean"))
    return means.groupBy("mean_of").agg(
        sort_array(collect_list(struct("pos", "mean")))["mean"].alias("mean")
    )


def _sum_by_topic(
    centres: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        residuals = _compute_residuals(batch)
        flat_indices = (
            _find_nearest_centroids(residuals, centres)[:, None] * _DIMENSIONS
            + np.arange(_DIMENSIONS)
        ).ravel()
        unique_indices = np.flatnonzero(np.bincount(flat_indices))
        yield pa.record_batch(
            {
                "cell": unique_indices,
                "sum": np.bincount(flat_indices, residuals.ravel())[unique_indices],
            }
        )


def _compute_residuals(batch: pa.RecordBatch) -> np.ndarray:
    """Subtract from each vector its projection onto its language's mean vector."""
    vectors, means = (
        batch[name].flatten().to_numpy().reshape(-1, _DIMENSIONS)
        for name in ("vector", "mean")
    )
    unit_means = _l2_normalize(means)
    return vectors - (vectors * unit_means).sum(axis=1, keepdims=True) * unit_means


def _find_nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ _l2_normalize(centres).T).argmax(axis=1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
