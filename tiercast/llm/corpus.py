"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    shiftrightunsigned,
    xxhash64,
)

# Word delimiters, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return col("`" + name.replace("`", "``") + "`")


def column_or_null(df: DataFrame, name: str, data_type: str = "string") -> Column:
    """Return column ``name`` cast to ``data_type``, or a typed null if it is missing from ``df``."""
    return (
        (column(name) if name in df.columns else lit(None)).cast(data_type).alias(name)
    )


def constant(value: list | dict, data_type: str) -> Column:
    """Embed a large collection in the query plan as a single literal instead of one expression per element."""
    return from_json(lit(json.dumps(value)), data_type)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(1 << 53)


def make_unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Return ``text_or_empty`` with invalid UTF-8 sequences replaced, so it can be decoded safely."""
    return make_valid_utf8(text_or_empty()).alias("text")


def text_hash() -> Column:
    """Hash the text as an extra join key, so results match their source rows even when ``doc_id`` is not unique."""
    return xxhash64(text_or_empty()).alias("text_hash")


def extract_words(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(f"[^{WHITESPACE_CHARS}]+"), 0)


def filter_by_results(
    docs: DataFrame, results: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Semi-join ``docs`` to ``results`` on ``doc_id`` and ``text_hash``. Use ``left_anti`` for unmatched rows."""
    id_col = make_unique_column_name(docs, "result_id")
    hash_col = make_unique_column_name(docs, "result_hash")
    result_keys = results.select(
        col("doc_id").alias(id_col), col("text_hash").alias(hash_col)
    )
    return docs.join(
        result_keys,
        doc_id().eqNullSafe(col(id_col)) & (text_hash() == col(hash_col)),
        how,
    )


def broadcast_if_small(materialized_df: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table of at most ``max_rows``. Larger ones use shuffle joins."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= max_rows
        else materialized_df
    )


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total text size in bytes, plus one byte per row."""
    return docs.agg(F.sum(octet_length(text_or_empty()) + 1)).first()[0] or 0


def estimate_task_count(
    spark: SparkSession, total_work: float, work_per_task: float
) -> int:
    """Scale the task count with the workload to bound task size, with at least one task per core."""
    return max(
        math.ceil(total_work / work_per_task), spark.sparkContext.defaultParallelism
    )
