"""Ingest incoming CSV files, validating each line so that one malformed record does not fail the batch."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    replace,
    split,
    transform,
    trim,
    url_decode,
    when,
)

from tiercast.functions.dates import parse_day_first
from tiercast.sources.schemas import TABLE_SCHEMAS
from tiercast.sources.scratch import materialize

# A file named <kind>_*.csv uses the schema of the corresponding table.
TABLE_BY_FILE_KIND = {
    "sales": "dept_sales",
    "features": "store_features",
    "stores": "stores",
}

_REQUIRED_COLUMNS = ("store", "dept", "ds")
_NULL_VALUES = ("", "NA")
_INTEGER_PATTERN = r"\A[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files in ``folder`` as an ``inbox_lines`` table with one row per line.

    Large files are split into blocks. Lines are numbered within each block and offset by the line
    count of the preceding blocks, which avoids processing a whole file in a single task.
    """
    block_keys = ["file_path", "file_block_start"]
    lines_df = materialize(
        spark.read.text(folder).select(
            monotonically_increasing_id().alias("line_id"),
            url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
                "file_name"
            ),
            col("value").alias("line_text"),
            *(f"_metadata.{column}" for column in block_keys),
        ),
        "inbox-lines",
    )
    preceding_blocks = (
        Window.partitionBy("file_path")
        .orderBy("file_block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        lines_df.groupBy(*block_keys)
        .agg(count("*").alias("n_lines"), F.min("line_id").alias("first_id"))
        .select(
            *block_keys,
            (
                coalesce(F.sum("n_lines").over(preceding_blocks), lit(0))
                + 1
                - col("first_id")
            ).alias("shift"),
        )
    )
    line_no = (col("line_id") + col("shift")).cast("int")
    return lines_df.join(offsets_df, block_keys).select(
        "line_id", "file_name", line_no.alias("line_no"), "line_text"
    )


def layout(file_kind: str) -> dict[str, str]:
    """Return the schema for ``file_kind`` in file order, with the ``week_end`` string replaced by a ``ds`` date."""
    return dict(
        ("ds", "date") if name == "week_end" else (name, t)
        for name, t in TABLE_SCHEMAS[TABLE_BY_FILE_KIND[file_kind]].items()
    )


def parse_lines(lines_df: DataFrame, file_kind: str) -> DataFrame:
    """Parse the data lines of ``file_kind`` files, adding ``kind``, the ``ok`` flag and the typed columns.

    A line is valid if it has the expected number of fields, its IDs and date are present, and every
    non-null field parses as its declared type. The typed columns are null for invalid lines.
    """
    schema = layout(file_kind)
    file_name = col("file_name")
    records_df = lines_df.filter(
        file_name.startswith(f"{file_kind}_")
        & file_name.endswith(".csv")
        & (col("line_no") != 1)
    )

    fields = split("line_text", ",", len(schema) + 1)
    cleaned_fields = transform(
        fields, lambda field: when(~trim(field).isin(*_NULL_VALUES), trim(field))
    )
    raw_values = {
        column: get("texts", position) for position, column in enumerate(schema)
    }
    parsed_df = records_df.withColumn("texts", cleaned_fields).withColumns(
        {
            column: _parse_field(raw_values[column], data_type)
            for column, data_type in schema.items()
        }
    )

    field_checks = (
        (
            col(c).isNotNull()
            if c in _REQUIRED_COLUMNS
            else col(c).isNotNull() | raw_values[c].isNull()
        )
        for c in schema
    )
    validated_df = parsed_df.withColumn(
        "ok", reduce(and_, field_checks, array_size("texts").eqNullSafe(len(schema)))
    )
    typed_cols = (when(col("ok"), col(column)).alias(column) for column in schema)
    return validated_df.select(
        *lines_df.columns, lit(file_kind).alias("kind"), "ok", *typed_cols
    )


def _parse_field(text: Column, data_type: str) -> Column:
    """Strictly parse ``text``. A plain cast would accept 'yes' as a boolean and '1e3' or 'NaN' as a number."""
    if data_type == "date":
        return parse_day_first(text)
    if data_type == "boolean":
        return when(lower(text).isin("true", "false"), text.try_cast(data_type))
    if data_type == "double":
        number = text.try_cast(data_type)
        return when(
            text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number
        )
    if data_type in ("int", "bigint"):
        return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))
    return text
