"""Latent semantic analysis of all passages in a corpus, using randomised SVD (Halko, Martinsson and Tropp, 2011).

The passage-term matrix has one row per passage and one column per hashed term, and is never materialized. Each task
multiplies its own rows by a thin, fixed-size matrix, and only the partial sums of those products are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, pmod, spark_partition_id

from tiercast.llm import corpus
from tiercast.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    ranges,
    sizes_to_row_indices,
    slice_batches,
)
from tiercast.llm.words import split_terms

N_COLUMNS = 1 << 15
STRIDE = 32
PASSAGE_WORDS = 2 * STRIDE

_PADDING_INDEX = N_COLUMNS
_OVERSAMPLING = 8
_SLICE_BYTES = 4 << 20
_TASK_BYTES = 64 << 20
_STRIPES, _FAN_IN = 32, 256
_PARTIAL_SUMS_SCHEMA = "stripe long, sum binary"
_CACHE_BLOCK_ROWS = 512
# Eigenvalues below this fraction of the largest one are treated as single-precision noise.
_RANK_TOLERANCE = 1e-11


def encode_term_hashes(texts: pa.Array) -> pa.Array:
    """Encode each text as a binary value of packed 32-bit term hashes."""
    terms = split_terms(texts)
    return to_binary_array(terms.hashes().astype(np.uint32), terms.bounds)


class Passages:
    """Sliding windows of ``PASSAGE_WORDS`` words, ``STRIDE`` words apart, over a batch from ``encode_term_hashes``.

    A passage is two adjacent blocks of ``STRIDE`` words, so overlapping passages reuse their shared block's result.
    """

    def __init__(self, encoded_texts: pa.Array) -> None:
        raw_bytes, byte_offsets = flatten_bytes(encoded_texts)
        self.terms = raw_bytes.view(np.uint32)
        self.bounds = byte_offsets // 4
        n_words = np.diff(self.bounds)
        n_blocks = -(-n_words // STRIDE)
        block_offsets = sizes_to_offsets(n_blocks)
        self._blocks = np.full(
            (block_offsets[-1] + 1, STRIDE), _PADDING_INDEX, np.uint16
        )
        self._blocks.ravel()[ranges(block_offsets[:-1] * STRIDE, n_words)] = (
            self.terms % N_COLUMNS
        )
        n_passages = n_blocks - (n_blocks > 1)
        self.row = sizes_to_row_indices(n_passages)
        self.start = ranges(0, n_passages) * STRIDE
        self._first = ranges(block_offsets[:-1], n_passages)
        self._second = np.where(
            n_blocks[self.row] > 1, self._first + 1, block_offsets[-1]
        )

    def text(self, row: int) -> np.ndarray:
        return self.terms[self.bounds[row] : self.bounds[row + 1]]

    def frequencies(self) -> np.ndarray:
        """Return the number of passages containing each hashed term, followed by the total passage count."""
        counts = np.bincount(self._entries()[1], minlength=N_COLUMNS + 1)
        counts[_PADDING_INDEX] = len(self.row)
        return counts

    def norms(self, idf: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        passage_indices, columns, counts = self._entries()
        return np.sqrt(
            np.bincount(
                passage_indices, np.square(idf[columns] * counts), len(self.row)
            )
        ).astype(np.float32)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the term counts by ``matrix``, which needs one row per hashed term and a final row of zeros."""
        block_sums = _sum_rows(matrix, self._blocks)
        return block_sums[self._first] + block_sums[self._second]

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the transposed term counts by ``matrix``, which needs one row per passage."""
        block_sums = np.zeros((len(self._blocks), matrix.shape[1]), np.float32)
        block_sums[self._first] += matrix
        block_sums[self._second] += matrix
        block_sums[-1] = 0
        columns = self._blocks.ravel()
        counts = np.bincount(columns, minlength=N_COLUMNS + 1)
        row_offsets = sizes_to_offsets(counts // STRIDE + 1)
        inverted_index = np.full(
            (row_offsets[-1], STRIDE), len(block_sums) - 1, np.int32
        )
        inverted_index.ravel()[ranges(row_offsets[:-1] * STRIDE, counts)] = (
            np.argsort(columns, kind="stable") // STRIDE
        )
        return np.add.reduceat(_sum_rows(block_sums, inverted_index), row_offsets[:-1])

    def _entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-zero entries in coordinate (COO) format: passage indices, column indices and counts."""
        columns = np.sort(
            np.hstack([self._blocks[self._first], self._blocks[self._second]]).astype(
                np.int32
            )
        )
        run_starts = np.flatnonzero(np.diff(columns, prepend=np.int32(-1)) != 0)
        return (
            run_starts // PASSAGE_WORDS,
            columns.ravel()[run_starts],
            np.diff(run_starts, append=columns.size),
        )


class LatentSpace(NamedTuple):
    """A fitted LSA model. ``axes`` holds the right singular vectors, scaled by ``idf`` to apply to raw term counts."""

    idf: np.ndarray
    axes: np.ndarray
    singular_values: np.ndarray

    def embed(self, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
        """Return the embeddings of the passages' L2-normalized TF-IDF vectors, and those vectors' original norms."""
        norms = passages.norms(self.idf)
        return passages.times(self.axes) / norms[:, None], norms


def fit_latent_space(
    texts: DataFrame, rank: int, power_iterations: int = 0, seed: int = 0
) -> LatentSpace:
    """Compute the top ``rank`` singular vectors of the L2-normalized TF-IDF matrix of all passages in ``texts``.

    ``texts`` needs a ``terms`` column from ``encode_term_hashes`` and a ``weight`` applied to each passage of the row.
    Runs one pass to count frequencies, ``power_iterations + 1`` for range finding, and one for the projected problem.
    """
    n_tasks = corpus.estimate_task_count(
        texts.sparkSession,
        texts.agg(F.sum(length("terms"))).first()[0] or 0,
        _TASK_BYTES,
    )

    def aggregate(
        map_func: Callable[..., np.ndarray], *constants: np.ndarray
    ) -> np.ndarray:
        return _sum_over_passages(texts, n_tasks, map_func, constants)

    frequencies = aggregate(lambda passages, _: passages.frequencies())
    idf = np.log((frequencies[_PADDING_INDEX] + 2) / (frequencies + 1)).astype(
        np.float32
    )
    idf[_PADDING_INDEX] = 0
    basis = np.random.default_rng(seed).standard_normal(
        (N_COLUMNS + 1, rank + _OVERSAMPLING), np.float32
    )
    for _ in range(power_iterations + 1):
        product = aggregate(_multiply_covariance, idf, basis)
        np.matmul(product, _compute_whitening_matrix(product), out=basis)
        del product
    eigvals, eigvecs = np.linalg.eigh(aggregate(_project_covariance, idf, basis))
    top_idx = np.argsort(-eigvals)[:rank]
    basis *= idf[:, None]
    return LatentSpace(
        idf,
        basis @ eigvecs[:, top_idx].astype(np.float32),
        np.sqrt(np.maximum(eigvals[top_idx], 0)),
    )


def _compute_whitening_matrix(matrix: np.ndarray) -> np.ndarray:
    """Return the small transform that orthonormalizes a tall matrix's columns and zeroes linearly dependent directions.

    Unlike QR factorisation, which makes several double-precision copies, this allocates nothing as large as the input.
    """
    gram = sum(
        rows.T.astype(np.float64) @ rows
        for rows in np.array_split(matrix, len(matrix) // _CACHE_BLOCK_ROWS)
    )
    eigvals, eigvecs = np.linalg.eigh(gram)
    norms = np.sqrt(
        np.where(eigvals > _RANK_TOLERANCE * eigvals.max(), eigvals, np.inf)
    )
    return (eigvecs / norms).astype(np.float32)


def _multiply_covariance(
    passages: Passages, weights: np.ndarray, idf: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    projected = (
        passages.times(idf[:, None] * matrix)
        * (weights / passages.norms(idf) ** 2)[:, None]
    )
    return idf[:, None] * passages.transposed_times(projected)


def _project_covariance(
    passages: Passages, weights: np.ndarray, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    projected = (
        passages.times(idf[:, None] * basis)
        * (np.sqrt(weights) / passages.norms(idf))[:, None]
    )
    return (projected.T @ projected).astype(np.float64)


def _sum_over_passages(
    texts: DataFrame,
    n_tasks: int,
    map_func: Callable[..., np.ndarray],
    constants: tuple,
) -> np.ndarray:
    """Sum the fixed-size arrays from ``map_func(passages, weights, *constants)`` with a tree aggregation per stripe."""
    bc_constants = texts.sparkSession.sparkContext.broadcast(constants)

    def compute_stripes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in slice_batches(batches, _SLICE_BYTES, "terms"):
            passages = Passages(batch["terms"])
            values = map_func(
                passages,
                batch["weight"].to_numpy().astype(np.float32)[passages.row],
                *bc_constants.value,
            )
            yield from enumerate(np.array_split(values, _STRIPES))

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _sum_stripes(
            (row["stripe"], _deserialize_tensor(row["sum"]))
            for batch in batches
            for row in batch.to_pylist()
        )

    sums = texts.coalesce(n_tasks).mapInArrow(
        lambda batches: _sum_stripes(compute_stripes(batches)), _PARTIAL_SUMS_SCHEMA
    )
    while n_tasks > 1:
        n_tasks = math.ceil(n_tasks / _FAN_IN)
        # Hash the partition ID: after the first level it encodes the stripe, so a plain modulo would cause skew.
        target_partition = pmod(F.hash(spark_partition_id()), n_tasks) * _STRIPES + col(
            "stripe"
        ).cast("int")
        sums = sums.repartitionById(n_tasks * _STRIPES, target_partition).mapInArrow(
            merge_sums, _PARTIAL_SUMS_SCHEMA
        )
    stripes = sorted(sums.collect())
    bc_constants.destroy()
    return np.concatenate(
        [_deserialize_tensor(serialized) for _, serialized in stripes]
    )


def _sum_stripes(stripes: Iterator[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for stripe, values in stripes:
        totals[stripe] = totals.get(stripe, 0) + values
    for stripe, total in totals.items():
        sink = pa.BufferOutputStream()
        pa.ipc.write_tensor(pa.Tensor.from_numpy(total), sink)
        yield pa.record_batch(
            {"stripe": [stripe], "sum": [sink.getvalue().to_pybytes()]}
        )


def _deserialize_tensor(serialized: bytes) -> np.ndarray:
    return pa.ipc.read_tensor(pa.BufferReader(serialized)).to_numpy()


def _sum_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute ``matrix[indices].sum(axis=1)`` in blocks of rows so that the running sums stay in the CPU cache."""
    sums = np.zeros((len(indices), matrix.shape[1]), np.float32)
    for start in range(0, len(indices), _CACHE_BLOCK_ROWS):
        acc = sums[start : start + _CACHE_BLOCK_ROWS]
        for row_indices in indices[start : start + _CACHE_BLOCK_ROWS].T:
            acc += matrix.take(row_indices, axis=0)
    return sums
