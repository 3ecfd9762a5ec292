"""Read and write results in the two CSV dialects that planners open in spreadsheets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_csv,
    regexp_replace,
    translate,
    when,
)

from tiercast.sources.schemas import to_ddl

_FRACTIONAL_TYPES = ("float", "double")


@dataclass(frozen=True)
class Dialect:
    separator: str
    decimal_mark: str


DECIMAL_COMMA = Dialect(separator=";", decimal_mark=",")
PLAIN = Dialect(separator=",", decimal_mark=".")


def write_csv(df: DataFrame, path: str, dialect: Dialect = DECIMAL_COMMA) -> None:
    """Overwrite ``path`` with CSV files that have a header, ISO dates, empty nulls and round-trippable numbers."""
    fractional_cols = [
        name for name, data_type in df.dtypes if data_type in _FRACTIONAL_TYPES
    ]
    formatted_cols = {
        name: translate(_format_number(col(name)), ".", dialect.decimal_mark)
        for name in fractional_cols
    }
    df.withColumns(formatted_cols).write.csv(
        path,
        mode="overwrite",
        header=True,
        sep=dialect.separator,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    dialect: Dialect = DECIMAL_COMMA,
) -> DataFrame:
    """Read ``write_csv`` output. ``schema`` maps column names to types, in file order, and must match the header."""
    raw_df = spark.read.csv(
        path,
        schema=_build_raw_schema(schema),
        header=True,
        enforceSchema=False,
        **_build_csv_options(dialect),
    )
    return raw_df.select(*_cast_columns(schema, dialect))


def read_csv_lines(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    dialect: Dialect = DECIMAL_COMMA,
) -> DataFrame:
    """Read CSV files like ``read_csv``, keeping each raw line in ``line_text``."""
    lines_df = (
        spark.read.text(path)
        .toDF("line_text")
        .filter(col("line_text") != dialect.separator.join(schema))
    )
    parsed_df = lines_df.withColumn(
        "fields",
        from_csv("line_text", _build_raw_schema(schema), _build_csv_options(dialect)),
    )
    return parsed_df.select("fields.*", "line_text").select(
        *_cast_columns(schema, dialect), "line_text"
    )


def _format_number(number: Column) -> Column:
    """Format ``number`` with enough digits to round-trip. A plain cast would write ten million as 1.0E7."""
    fixed_point = regexp_replace(
        number.try_cast("decimal(30, 10)").cast("string"), r"(\.\d+?)0+$", "$1"
    )
    return coalesce(when(F.abs(number) >= 1e7, fixed_point), number.cast("string"))


def _build_csv_options(dialect: Dialect) -> dict[str, str]:
    return {"sep": dialect.separator, "escape": '"', "mode": "FAILFAST"}


def _build_raw_schema(schema: Mapping[str, str]) -> str:
    return to_ddl(
        {
            name: "string" if data_type in _FRACTIONAL_TYPES else data_type
            for name, data_type in schema.items()
        }
    )


def _cast_columns(schema: Mapping[str, str], dialect: Dialect) -> list[Column]:
    def parse_number(name: str) -> Column:
        return translate(name, dialect.decimal_mark, ".").cast(schema[name]).alias(name)

    return [
        parse_number(name) if data_type in _FRACTIONAL_TYPES else col(name)
        for name, data_type in schema.items()
    ]
