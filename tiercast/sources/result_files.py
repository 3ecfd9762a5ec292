"""Read and write experiment result files: one per configuration, with a prediction and tuning time per learner."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    create_map,
    get,
    lit,
    lower,
    nullif,
    raise_error,
    regexp_extract,
    replace,
    size,
    split,
    transform,
    translate,
    trim,
    try_element_at,
    url_decode,
    url_encode,
    when,
)

from tiercast.operators.joins import lookup_join
from tiercast.sources.schemas import LEARNER_CODES, TABLE_SCHEMAS, to_ddl

# Only files with this tag in their name contain cross-validated runs.
NAME_TAG = "CV"

_COLUMN_TO_HEADER = {
    "date": "ds",
    "y": "weekly_sales",
    **{f"yhat_{code.lower()}": f"prediction_{code.lower()}" for code in LEARNER_CODES},
}
_REQUIRED_HEADERS = ("store", "horizon", "weekly_sales")
_OUTSIDE_QUOTES_PATTERN = '(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'


def write_result_files(results_df: DataFrame, folder: str) -> None:
    """Write results as CSV with headers, partitioned by file name.

    A partition can contain multiple part files, so large results are written in parallel. Names
    are URL-encoded because some file systems and locales do not support accented characters.
    """
    encoded_df = results_df.withColumn("file_name", url_encode("file_name"))
    writer = encoded_df.write.partitionBy("file_name").option(
        "partitionOverwriteMode", "static"
    )
    writer.csv(folder, mode="overwrite", header=True)


def read_result_files(
    spark: SparkSession, folder: str, tag: str = NAME_TAG
) -> DataFrame:
    """Read ``run_results`` written by ``write_result_files``, pruned to file names that contain ``tag``."""
    results_df = spark.read.csv(
        folder,
        schema=to_ddl(TABLE_SCHEMAS["run_results"]),
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return results_df.withColumn("file_name", url_decode("file_name")).filter(
        col("file_name").contains(tag)
    )


def read_flat_result_files(
    spark: SparkSession,
    folder: str,
    tag: str = NAME_TAG,
    renamed: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``run_results`` from standalone files exported by other tools or from ``write_result_files`` output.

    Columns are resolved from each file's header, ignoring case and order. Extra columns, such as an index or scores,
    are dropped, and missing learners are null. A single ``predictions`` column maps to the learner with a tuning time.
    A ``;`` in the header implies decimal commas. ``renamed`` adds header aliases for the store, date and target.
    """
    aliases = _COLUMN_TO_HEADER | {
        alias: name.replace("week_end", "ds") for alias, name in (renamed or {}).items()
    }
    alias_map = create_map(*(lit(name) for pair in aliases.items() for name in pair))

    path = col("_metadata.file_path")
    partition_value = nullif(
        regexp_extract(path, "/file_name=([^/]+)/[^/]+$", 1), lit("")
    )
    file_name = coalesce(
        url_decode(_decode_uri_component(partition_value)),
        _decode_uri_component(col("_metadata.file_name")),
    )
    lines_df = spark.read.text(folder, recursiveFileLookup=True).filter(
        file_name.contains(tag) & (trim("value") != "")
    )
    lines_df = lines_df.select(
        path.alias("path"), file_name.alias("file_name"), "value"
    )

    separator = when(col("header").contains(";"), ";").otherwise(",")
    column_names = transform(
        _split_fields(lower("header"), separator),
        lambda name: coalesce(try_element_at(alias_map, name), name),
    )
    headers_df = (
        lines_df.filter(col("value").rlike(r"(?i)\bhorizon\b"))
        .groupBy("path")
        .agg(F.min("value").alias("header"))
    )
    records_df = lookup_join(
        lines_df, headers_df.withColumn("headings", column_names), ["path"]
    ).filter("not value <=> header")
    has_required_headers = (
        size(array_except(lit(list(_REQUIRED_HEADERS)), "headings")) == 0
    )
    header_error = raise_error(
        concat("file_name", lit(f" needs a header with {', '.join(_REQUIRED_HEADERS)}"))
    )
    records_df = records_df.withColumn(
        "fields",
        when(has_required_headers, _split_fields(col("value"), separator)).otherwise(
            header_error
        ),
    )

    def get_raw_field(name: str) -> Column:
        return nullif(
            get("fields", array_position("headings", name).cast("int") - 1), lit("")
        )

    def parse_field(name: str, data_type: str) -> Column:
        value = get_raw_field(name)
        if name.startswith("prediction_"):
            has_tuning_time = array_contains(
                "headings", name.replace("prediction", "tuning_time")
            )
            value = coalesce(value, when(has_tuning_time, get_raw_field("predictions")))
        return (
            when(separator == ";", translate(value, ",", "."))
            .otherwise(value)
            .cast(data_type)
            .alias(name)
        )

    typed_cols = (
        parse_field(name, data_type)
        for name, data_type in TABLE_SCHEMAS["run_results"].items()
        if name != "file_name"
    )
    return records_df.select("file_name", *typed_cols)


def _split_fields(line: Column, separator: Column) -> Column:
    raw_fields = split(line, concat(separator, lit(_OUTSIDE_QUOTES_PATTERN)))
    return transform(raw_fields, lambda field: btrim(field, lit('" ')))


def _decode_uri_component(component: Column) -> Column:
    return url_decode(replace(component, lit("+"), lit("%2B")))
