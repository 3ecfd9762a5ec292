"""Count the fingerprint at every word position across a corpus, and report each document's repeated fingerprints.

One Spark row per fingerprint would take several times the space of the text, so they are shuffled as packed arrays:

1. Each task splits its rows into *chunks*, pre-aggregates fingerprint counts per chunk, and hash-partitions the
   distinct fingerprints into *buckets*. This limits skew: even a very common passage is sent only once per chunk.
2. Requests are grouped by bucket and their counts summed. Each chunk gets a response in the same order as its request.
3. Responses are grouped by chunk and mapped back to document positions, using an index sent along with the requests.

As the corpus grows, the number of chunks and buckets increases while their size stays the same.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tiercast.llm import corpus
from tiercast.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    distinct,
    flatten_bytes,
    to_list_array,
    slice_batches,
)

CHUNK_BYTES = 8 << 20

_CLASSES_PER_DOUBLING = 6
_INT64_LIST_TYPE = pa.list_(pa.int64())
_INDEX_TYPE = pa.struct(
    {
        "doc_id": _INT64_LIST_TYPE,
        "text_hash": _INT64_LIST_TYPE,
        "size": _INT64_LIST_TYPE,
        "bucket": pa.binary(),
        "back": pa.binary(),
    }
)
_ROUTING_FIELDS = {"bucket": pa.int32(), "chunk": pa.int64(), "index": _INDEX_TYPE}
_REQUEST_SCHEMA = pa.schema(
    {**_ROUTING_FIELDS, "checks": pa.binary(), "counts": pa.binary()}
)
_RESPONSE_SCHEMA = pa.schema(
    {**_ROUTING_FIELDS, "classes": pa.binary(), "numbers": pa.binary()}
)


@dataclass(frozen=True)
class Fingerprints:
    """Two 64-bit hashes per item: ``routes`` determines its bucket, and ``checks`` identifies it within that bucket."""

    routes: np.ndarray
    checks: np.ndarray
    sizes: np.ndarray


@dataclass(frozen=True)
class Repeats:
    """The items in a chunk that occur more than once in the corpus.

    ``positions`` are ascending indices into all of the chunk's items, and ``bounds`` are the document offsets into
    those items. ``classes`` are log-scale frequency bins. ``ids``, if requested, are equal if and only if the items are.
    """

    bounds: np.ndarray
    positions: np.ndarray
    classes: np.ndarray
    ids: np.ndarray | None


@dataclass(frozen=True)
class RepeatCounter:
    """Count repeated items across a corpus.

    ``fingerprint`` hashes the items in a batch of texts. ``summarize`` converts their repeats into the columns
    declared by the ``returns`` schema.
    """

    fingerprint: Callable[[pa.Array], Fingerprints]
    summarize: Callable[[Repeats], dict[str, pa.Array | np.ndarray]]
    returns: str
    check_bytes: int = 8
    with_ids: bool = False

    def apply(self, docs: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
        """Return ``doc_id``, ``text_hash`` and the ``returns`` columns for every row of ``docs``."""
        n_buckets = corpus.estimate_task_count(
            docs.sparkSession, corpus.count_text_bytes(docs), chunk_bytes
        )
        # Sort to make chunking deterministic, so that a retried task produces the same chunks.
        texts = docs.select(corpus.doc_id(), corpus.text_hash(), corpus.text_or_empty())
        texts = texts.sortWithinPartitions("doc_id", "text_hash")

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            for chunk_number, chunk in enumerate(slice_batches(batches, chunk_bytes)):
                yield from self._ask(
                    chunk, (chunk_number << 32) + partition_id, n_buckets
                )

        requests = texts.mapInArrow(
            build_requests, from_arrow_schema(_REQUEST_SCHEMA)
        ).repartitionById(n_buckets, "bucket")
        responses = requests.groupBy("bucket").applyInArrow(
            lambda table: self._answer(table), from_arrow_schema(_RESPONSE_SCHEMA)
        )
        by_chunk = responses.repartition(n_buckets, "chunk").groupBy("chunk")
        schema = f"doc_id long, text_hash long, {self.returns}"
        return by_chunk.applyInArrow(
            lambda table: self._lay_out(table, n_buckets), schema
        )

    def _ask(
        self, chunk: pa.RecordBatch, chunk_id: int, n_buckets: int
    ) -> Iterator[pa.RecordBatch]:
        fingerprints = [
            self.fingerprint(batch["text"]) for batch in slice_batches([chunk])
        ]
        routing_hashes = np.concatenate([part.routes for part in fingerprints])
        item_ids, first_seen = distinct(routing_hashes)
        back_offsets = (np.arange(len(routing_hashes)) - first_seen[item_ids]).astype(
            np.uint32
        )
        first_indices = np.flatnonzero(back_offsets == 0)
        buckets = (routing_hashes[first_indices] % np.uint64(n_buckets)).astype(
            np.min_scalar_type(n_buckets)
        )
        request_indices = first_indices[np.argsort(buckets, kind="stable")]
        bucket_ids, bucket_sizes = np.unique(buckets, return_counts=True)
        check_hashes = (
            np.concatenate([part.checks for part in fingerprints])[request_indices]
            .view(np.uint8)
            .reshape(-1, 8)
        )
        yield _make_record_batch(
            _REQUEST_SCHEMA,
            bucket=bucket_ids,
            chunk=np.full(len(bucket_ids), chunk_id),
            checks=to_binary_array(
                check_hashes[:, -self.check_bytes :], sizes_to_offsets(bucket_sizes)
            ),
            counts=to_binary_array(
                np.bincount(item_ids).astype(np.uint32)[item_ids[request_indices]],
                sizes_to_offsets(bucket_sizes),
            ),
        )
        doc_columns = (
            chunk["doc_id"],
            chunk["text_hash"],
            np.concatenate([part.sizes for part in fingerprints]),
        )
        index = [to_list_array(values, [0, len(values)]) for values in doc_columns]
        index += [
            to_binary_array(values, [0, len(values)])
            for values in (buckets, back_offsets)
        ]
        index = pa.StructArray.from_arrays(index, type=_INDEX_TYPE)
        yield _make_record_batch(
            _REQUEST_SCHEMA,
            bucket=[chunk["text_hash"][0].as_py() % n_buckets],
            chunk=[chunk_id],
            index=index,
        )

    def _answer(self, table: pa.Table) -> pa.Table:
        index_rows, requests = _split(table)
        packed_hashes, byte_offsets = flatten_bytes(requests["checks"])
        offsets = byte_offsets // self.check_bytes
        check_hashes = np.zeros((offsets[-1], 8), np.uint8)
        check_hashes[:, : self.check_bytes] = packed_hashes.reshape(
            -1, self.check_bytes
        )
        item_ids, _ = distinct(check_hashes.view(np.uint64).ravel())
        totals = np.bincount(
            item_ids, flatten_bytes(requests["counts"])[0].view(np.uint32)
        )
        freq_bins = np.minimum(np.log2(totals) * _CLASSES_PER_DOUBLING, 255).astype(
            np.uint8
        )[item_ids]
        responses = {
            "bucket": requests["bucket"],
            "chunk": requests["chunk"],
            "classes": to_binary_array(freq_bins, offsets),
        }
        if self.with_ids:
            repeat_ids = np.cumsum(totals > 1, dtype=np.uint32)
            responses["numbers"] = to_binary_array(
                repeat_ids[item_ids[freq_bins > 0]],
                sizes_to_offsets(freq_bins > 0)[offsets],
            )
        passthrough = {name: index_rows[name] for name in _ROUTING_FIELDS}
        return pa.Table.from_batches(
            [
                _make_record_batch(_RESPONSE_SCHEMA, **responses),
                _make_record_batch(_RESPONSE_SCHEMA, **passthrough),
            ]
        )

    def _lay_out(self, table: pa.Table, n_buckets: int) -> pa.Table:
        index_rows, responses = _split(table)
        index = index_rows["index"][0]
        responses = responses.sort_by("bucket")
        back_offsets = np.frombuffer(index["back"].as_buffer(), np.uint32)
        buckets = np.frombuffer(
            index["bucket"].as_buffer(), np.min_scalar_type(n_buckets)
        )
        bucket_order = np.argsort(buckets, kind="stable")
        response_indices = np.zeros(len(back_offsets), np.int64)
        response_indices[np.flatnonzero(back_offsets == 0)[bucket_order]] = np.arange(
            len(bucket_order)
        )
        response_indices = response_indices[np.arange(len(back_offsets)) - back_offsets]
        freq_bins = flatten_bytes(responses["classes"])[0]
        positions = np.flatnonzero(freq_bins[response_indices])
        ids = None
        if self.with_ids:
            ids = buckets[bucket_order].astype(np.int64)
            ids[freq_bins > 0] += flatten_bytes(responses["numbers"])[0].view(
                np.uint32
            ) * np.int64(n_buckets)
            ids = ids[response_indices[positions]]
        repeats = Repeats(
            sizes_to_offsets(index["size"].values.to_numpy()),
            positions,
            freq_bins[response_indices[positions]],
            ids,
        )
        key_columns = {name: index[name].values for name in ("doc_id", "text_hash")}
        return pa.table({**key_columns, **self.summarize(repeats)})


def _make_record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch with ``schema``, filling missing columns with nulls."""
    n_rows = len(columns["chunk"])
    table = pa.table(
        {
            field.name: columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in schema
        }
    )
    return pa.RecordBatch.from_arrays(
        [values.combine_chunks() for values in table.cast(schema).columns],
        schema=schema,
    )


def _split(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split ``table`` into chunk index rows and request or response rows."""
    return table.filter(table["index"].is_valid()), table.drop_columns("index").filter(
        table["index"].is_null()
    )
