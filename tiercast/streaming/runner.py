"""Helpers for reading file streams and running queries until all available input is processed."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame

from tiercast.plans.inputs import Inputs
from tiercast.sources.outputs import Outputs
from tiercast.sources.schemas import TABLE_SCHEMAS, to_ddl

# Limits reprocessing if the job is interrupted while ingesting a large backlog.
MAX_FILES_PER_BATCH = 10_000
# By default, Spark would skip files with a timestamp more than a week older than the latest file's.
_MAX_FILE_AGE = "36500d"


def read_input_stream(inputs: Inputs, name: str) -> DataFrame:
    """Read the Parquet files of input ``name`` as a stream, using its declared schema."""
    # The file source requires a directory or a glob. Using a glob also supports single-file locations.
    parent_dir, _, basename = inputs.location(name).rstrip("/").rpartition("/")
    pattern = (
        _escape_glob(parent_dir + "/" if parent_dir else "")
        + "{"
        + _escape_glob(basename)
        + "}"
    )
    reader = inputs.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    return reader.options(
        maxFilesPerTrigger=MAX_FILES_PER_BATCH, maxFileAge=_MAX_FILE_AGE
    ).parquet(pattern)


def process_available_batches(
    stream: DataFrame, outputs: Outputs, batch_handler: Callable[[DataFrame, int], None]
) -> None:
    """Process all available files, passing each micro-batch of new or updated rows and its ID to ``batch_handler``."""
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", outputs.path("checkpoint")
    )
    writer.foreachBatch(batch_handler).trigger(
        availableNow=True
    ).start().awaitTermination()


def with_cached_batch(
    batch_handler: Callable[[DataFrame], None],
) -> Callable[[DataFrame, int], None]:
    """Wrap ``batch_handler`` in a ``foreachBatch`` callback that caches the micro-batch for reuse across actions."""

    def process_batch(batch: DataFrame, _: int) -> None:
        batch.persist()
        try:
            batch_handler(batch)
        finally:
            batch.unpersist()

    return process_batch


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)
