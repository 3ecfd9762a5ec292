"""Read input tables and enforce their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, raise_error

from tiercast.functions.dates import DAY_FIRST_FORMAT
from tiercast.sources import filesystem
from tiercast.sources.schemas import HEADER_ALIASES, TABLE_SCHEMAS, to_ddl

CATALOG_PREFIX = "table:"

# A null in these columns would be mistaken for an aggregate node in the hierarchy.
_ID_COLUMNS = ("store", "dept")


class MissingColumnsError(ValueError):
    """Raised when an input is missing columns declared in its schema."""


def locate_table(spark: SparkSession, data_dir: str, name: str) -> str:
    """Find ``<name>.parquet`` in ``data_dir``, falling back to ``<name>.csv``. Either may be a file or a directory."""
    candidates = [f"{data_dir}/{name}.{extension}" for extension in ("parquet", "csv")]
    for path in candidates:
        if filesystem.exists(spark, path):
            return path
    raise FileNotFoundError(
        f"input {name} not found; looked for {' and '.join(candidates)}"
    )


def read_table(
    spark: SparkSession,
    name: str,
    location: str,
    renamed: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read input ``name`` from Parquet, CSV with a header row (``*.csv``) or the catalog (``table:<name>``).

    ``renamed`` maps lowercase source column names to the names declared in the schema.
    """
    if location.startswith(CATALOG_PREFIX):
        return conform_to_schema(
            spark.table(location.removeprefix(CATALOG_PREFIX)), name, renamed
        )
    if location.lower().rstrip("/").endswith(".csv"):
        return conform_to_schema(
            _read_csv_with_header(spark, name, location, renamed or {}), name
        )
    return conform_to_schema(spark.read.parquet(location), name, renamed)


def conform_to_schema(
    df: DataFrame, name: str, renamed: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast the declared columns of input ``name``. Dates declared as strings are formatted day-first."""
    columns = _resolve_column_names(df.columns, renamed or {})
    missing = [column for column in TABLE_SCHEMAS[name] if column not in columns]
    if missing:
        found = ", ".join(df.columns)
        raise MissingColumnsError(
            f"input {name} lacks the columns: {', '.join(missing)}; it has {found}"
        )
    source_types = dict(zip(columns, (data_type for _, data_type in df.dtypes)))

    def cast_column(column: str, target_type: str) -> Column:
        needs_date_format = target_type == "string" and source_types[column].startswith(
            ("date", "timestamp")
        )
        return (
            date_format(column, DAY_FIRST_FORMAT)
            if needs_date_format
            else col(column).cast(target_type)
        ).alias(column)

    return df.toDF(*columns).select(
        *(
            cast_column(column, target_type)
            for column, target_type in TABLE_SCHEMAS[name].items()
        )
    )


def _resolve_column_names(
    headers: Iterable[str], renamed: Mapping[str, str]
) -> list[str]:
    """Normalize headers and apply renames and aliases. A column that collides with a rename gets a ``_`` prefix."""
    normalized = [header.strip().lower() for header in headers]
    rename_targets = {renamed[header] for header in normalized if header in renamed}
    aliased = (HEADER_ALIASES.get(header, header) for header in normalized)
    return [
        renamed.get(header, f"_{name}" if name in rename_targets else name)
        for header, name in zip(normalized, aliased)
    ]


def _read_csv_with_header(
    spark: SparkSession, name: str, path: str, renamed: Mapping[str, str]
) -> DataFrame:
    """Read a CSV using the header's column order and the declared types. A malformed value or null ID fails the job."""
    headers = spark.read.csv(path, header=True).columns
    columns = _resolve_column_names(headers, renamed)
    types = {
        header: TABLE_SCHEMAS[name].get(column, "string")
        for header, column in zip(headers, columns)
    }
    df = spark.read.csv(
        path,
        schema=to_ddl(types),
        header=True,
        enforceSchema=False,
        nullValue="NA",
        mode="FAILFAST",
    )
    id_checks = {
        key: coalesce(key, raise_error(f"a row of {path} has no {key}"))
        for key in _ID_COLUMNS
        if key in columns
    }
    return df.toDF(*columns).withColumns(id_checks)
