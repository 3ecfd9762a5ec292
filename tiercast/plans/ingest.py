"""Jobs that ingest, export and validate data."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tiercast.functions.dates import parse_day_first
from tiercast.operators.audit import audit_inputs
from tiercast.operators.hierarchy import CHAIN_HIERARCHY
from tiercast.plans.inputs import Inputs
from tiercast.session import run_concurrently
from tiercast.settings import DEFAULTS, Settings
from tiercast.sources import inbox
from tiercast.sources.delimited import DECIMAL_COMMA, Dialect, read_csv_lines, write_csv
from tiercast.sources.narrowing import downcast_columns, compute_numeric_ranges
from tiercast.sources.outputs import Outputs
from tiercast.sources.schemas import COVARIATES
from tiercast.sources.scratch import materialize

RAW_INPUTS = ("dept_sales", "store_features", "stores")
_CHOICE = "struct<table_name: string, column_name: string, min_value: double, max_value: double, narrow_type: string>"


def csv_source(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Load raw CSV lines into one typed table per file kind, and quarantine the malformed ones.

    Returns every data line with its validity flag ``ok`` and, for valid lines, the parsed values.
    """
    lines = Inputs(spark, data_dir, settings).table("inbox_lines")
    parsed_by_kind = (
        inbox.parse_lines(lines, kind) for kind in inbox.TABLE_BY_FILE_KIND
    )
    parsed = materialize(
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            parsed_by_kind,
        ),
        "inbox",
    )
    typed_tables = {
        table: parsed.filter(col("ok") & (col("kind") == kind)).select(
            *inbox.layout(kind)
        )
        for kind, table in inbox.TABLE_BY_FILE_KIND.items()
    }
    with Outputs(spark, "csv_source", out_dir) as outputs:
        outputs.tables(
            {
                **typed_tables,
                "quarantine": parsed.filter(~col("ok")).select(*lines.columns, "kind"),
            }
        )
    return parsed.select(
        "line_id",
        "kind",
        "ok",
        "store",
        "dept",
        "ds",
        "weekly_sales",
        *COVARIATES,
        "store_type",
        "store_size",
    )


def csv_sink(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
    dialect: Dialect = DECIMAL_COMMA,
) -> DataFrame:
    """Export the stored leaf forecasts as CSV, and return every written line with the values read back from it."""
    forecasts = Inputs(spark, data_dir, settings).leaf_forecasts.withColumnRenamed(
        "yhat", "prediction"
    )
    key_columns = ["round_date", "ds", "series_key"]
    value_columns = ["prediction", "p_20", "p_80"]
    export_df = forecasts.withColumn("series_key", CHAIN_HIERARCHY.series_key()).select(
        *key_columns, *value_columns
    )
    with Outputs(spark, "csv_sink", out_dir) as outputs:
        export_path = outputs.path("leaf_forecasts")
        write_csv(export_df, export_path, dialect)
    lines = read_csv_lines(spark, export_path, dict(export_df.dtypes), dialect)
    return lines.select(
        *key_columns,
        *CHAIN_HIERARCHY.keys_of_series("series_key"),
        *value_columns,
        "line_text",
    )


def numeric_downcast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the raw inputs with numeric columns downcast to the smallest type that fits; return the selected types."""
    inputs = Inputs(spark, data_dir, settings)

    def write_downcast_table(table_name: str) -> list:
        ranges = compute_numeric_ranges(inputs.table(table_name))
        outputs.table(table_name, downcast_columns(inputs.table(table_name), ranges))
        return [
            struct(*map(lit, (table_name, *column_range))) for column_range in ranges
        ]

    with Outputs(spark, "numeric_downcast", out_dir) as outputs:
        downcast_reports = run_concurrently(
            spark, *(partial(write_downcast_table, name) for name in RAW_INPUTS)
        )
    return spark.range(1, numPartitions=1).select(
        inline(
            array(*(row.cast(_CHOICE) for report in downcast_reports for row in report))
        )
    )


def input_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Before a run, count the input rows that preprocessing would reject, modify, duplicate or leave unmatched."""
    return audit_inputs(*map(Inputs(spark, data_dir, settings).table, RAW_INPUTS))


def parse_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each distinct date string in the sales data with its parsed date (null if invalid) and row count."""
    date_counts = (
        Inputs(spark, data_dir, settings)
        .table("dept_sales")
        .groupBy("week_end")
        .agg(count("*").alias("n_rows"))
    )
    return date_counts.select(
        "week_end", parse_day_first(col("week_end")).alias("ds"), "n_rows"
    )
