"""Read and write a corpus as flat files of token ids that can be memory-mapped for training.

A dataset directory holds *parts* and a Parquet ``manifest`` that lists them in order. Each part consists of three
little-endian arrays:

- ``<name>.tokens``: the concatenated token ids of its documents, as unsigned integers of ``id_bytes`` bytes;
- ``<name>.offsets``: each document's start offset, followed by the final end offset, as unsigned 64-bit integers;
- ``<name>.docs``: each document's id as a signed 64-bit integer. The first ``n_unnamed`` documents have null ids.

The manifest's ``token_base`` and ``doc_base`` are prefix sums over the parts and give each part's global offsets.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from tiercast.llm import corpus
from tiercast.llm.arrays import (
    to_binary_array,
    to_list_array,
    run_start_mask,
    slice_batches,
)
from tiercast.llm.encoder import Encoder, broadcast_encoder

PART_BYTES = 32 << 20

_ENCODE_BATCH_BYTES = 2 << 20
_READ_BATCH_TOKENS = 1 << 20
_SORT_COLUMNS = ("doc_id", "text_hash")
_PARTS_SCHEMA = (
    "part long, name string, id_bytes long, n_docs long, n_unnamed long, n_tokens long"
)


def write_token_files(
    docs: DataFrame,
    base_path: str,
    end_id: int,
    vocabulary: str | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and write to ``base_path`` in ``doc_id`` order; return the manifest.

    Token ids use two bytes if they all fit and four otherwise. A null or empty text yields only ``end_id``. Every row
    is written: null document ids sort first, and ties are broken by text hash. Each part holds about ``part_bytes`` of
    text. ``base_path`` must be a path shared by all executors or a URI that PyArrow can write to, and must not already
    contain a manifest.

    Each task attempt writes uniquely named files, and only successful attempts are recorded in the manifest, which is
    written last. A lost executor therefore leaves at most orphaned files.
    """
    if not 0 <= end_id < 1 << 32:
        raise ValueError("the end id must fit an unsigned 32-bit integer")
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, vocabulary)
    keyed_docs = docs.select(
        corpus.doc_id(), corpus.text_hash(), corpus.text_or_empty()
    )
    n_parts = corpus.estimate_task_count(
        spark, corpus.count_text_bytes(docs), part_bytes
    )
    # Duplicate rows are interchangeable, so salting with the input partition id can spread them over several parts.
    partitioned = keyed_docs.withColumn(
        "split", spark_partition_id()
    ).repartitionByRange(n_parts, *_SORT_COLUMNS, "split")
    texts = partitioned.sortWithinPartitions(*_SORT_COLUMNS).select(
        "doc_id", corpus.valid_utf8_text()
    )
    parts = texts.mapInArrow(
        lambda batches: _write_part(batches, base_path, get_encoder(), end_id),
        _PARTS_SCHEMA,
    )
    # This window stays small: it has one row per part, not per document.
    preceding_window = (
        Window.partitionBy("id_bytes")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    base_offsets = {
        f"{unit}_base": coalesce(F.sum(f"n_{unit}s").over(preceding_window), lit(0))
        for unit in ("token", "doc")
    }
    parts.withColumns(base_offsets).write.parquet(f"{base_path}/manifest")
    return spark.read.parquet(f"{base_path}/manifest")


def read_token_files(
    spark: SparkSession, base_path: str, packed: bool = False
) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers. Files on a mounted
    file system are memory-mapped; from an object store, each task fetches one part at a time.
    """
    manifest = spark.read.parquet(f"{base_path}/manifest")

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(base_path, part, packed)

    schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<long>'}"
    return manifest.repartitionById(
        max(manifest.count(), 1), col("part").cast("int")
    ).mapInArrow(read_parts, schema)


def _write_part(
    batches: Iterator[pa.RecordBatch], base_path: str, encoder: Encoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    batch_iter = slice_batches(batches, _ENCODE_BATCH_BYTES)
    if (first_batch := next(batch_iter, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    id_bytes = 2 if max(encoder.largest_id, end_id) < 1 << 16 else 4
    name = f"tokens-{partition_id:06d}-{uuid.uuid4().hex[:12]}"
    n_docs = 0
    n_null_ids = 0
    n_tokens = 0
    filesystem, path = _resolve_filesystem(base_path)
    filesystem.create_dir(path)
    with (
        filesystem.open_output_stream(f"{path}/{name}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{path}/{name}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{path}/{name}.docs") as doc_ids_file,
    ):
        offsets_file.write(bytes(8))
        for batch in chain([first_batch], batch_iter):
            token_ids, batch_offsets = encoder.ids(batch["text"])
            end_offsets = n_tokens + np.cumsum(np.diff(batch_offsets) + 1)
            tokens_file.write(
                np.insert(
                    token_ids.astype(f"<u{id_bytes}"), batch_offsets[1:], end_id
                ).tobytes()
            )
            offsets_file.write(end_offsets.astype("<u8").tobytes())
            doc_ids_file.write(
                batch["doc_id"].fill_null(0).to_numpy().astype("<i8").tobytes()
            )
            n_docs, n_null_ids, n_tokens = (
                n_docs + batch.num_rows,
                n_null_ids + batch["doc_id"].null_count,
                int(end_offsets[-1]),
            )
    part_stats = {
        "id_bytes": id_bytes,
        "n_docs": n_docs,
        "n_unnamed": n_null_ids,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist(
        [{"part": partition_id, "name": name, **part_stats}]
    )


def _read_part(base_path: str, part: dict, packed: bool) -> Iterator[pa.RecordBatch]:
    tokens = _load_array(
        base_path, f"{part['name']}.tokens", f"<u{part['id_bytes']}", part["n_tokens"]
    )
    offsets = _load_array(
        base_path, f"{part['name']}.offsets", "<u8", part["n_docs"] + 1
    ).astype(np.int64)
    doc_ids = _load_array(base_path, f"{part['name']}.docs", "<i8", part["n_docs"])
    batch_starts = np.flatnonzero(run_start_mask(offsets[:-1] // _READ_BATCH_TOKENS))
    for start, stop in zip(batch_starts, [*batch_starts[1:], part["n_docs"]]):
        token_ids = tokens[offsets[start] : offsets[stop]]
        batch_offsets = offsets[start : stop + 1] - offsets[start]
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    np.array(doc_ids[start:stop]),
                    mask=np.arange(start, stop) < part["n_unnamed"],
                ),
                "start": part["token_base"] + offsets[start:stop],
                "n_tokens": np.diff(batch_offsets),
                "ids": (
                    to_binary_array(token_ids.astype("<u4"), batch_offsets)
                    if packed
                    else to_list_array(token_ids.astype(np.int64), batch_offsets)
                ),
            }
        )


def _load_array(
    base_path: str, filename: str, dtype: str, expected_length: int
) -> np.ndarray:
    filesystem, path = _resolve_filesystem(base_path)
    if isinstance(filesystem, fs.LocalFileSystem):
        values = np.asarray(np.memmap(f"{path}/{filename}", dtype, mode="r"))
    else:
        with filesystem.open_input_file(f"{path}/{filename}") as source:
            values = np.frombuffer(source.read_buffer(), dtype)
    if len(values) != expected_length:
        raise ValueError(
            f"{base_path}/{filename} holds {len(values)} values, but the manifest says {expected_length}"
        )
    return values


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
