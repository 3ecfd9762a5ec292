"""Schema definitions for the input tables."""

from __future__ import annotations

from collections.abc import Mapping

MARKDOWNS = ("markdown1", "markdown2", "markdown3", "markdown4", "markdown5")
MEASUREMENTS = ("temperature", "fuel_price", *MARKDOWNS, "cpi", "unemployment")
COVARIATES = (*MEASUREMENTS, "is_holiday")
STORE_ATTRIBUTES = ("store_size", "size_type")

LEARNER_CODES = ("EN", "RF", "XGB", "LGBM")

_SALES_SCHEMA = {
    "store": "bigint",
    "dept": "bigint",
    "week_end": "string",
    "weekly_sales": "double",
    "is_holiday": "boolean",
}

TABLE_SCHEMAS: Mapping[str, Mapping[str, str]] = {
    "stores": {"store": "bigint", "store_type": "string", "store_size": "int"},
    "store_features": {
        "store": "bigint",
        "week_end": "string",
        **dict.fromkeys(MEASUREMENTS, "double"),
        "is_holiday": "boolean",
    },
    "dept_sales": _SALES_SCHEMA,
    "sales_updates": {
        "update_id": "bigint",
        "received_at": "timestamp",
        **_SALES_SCHEMA,
    },
    "transactions": {
        "store": "bigint",
        "dept": "bigint",
        "week_end": "date",
        "weekly_sales": "double",
    },
    "inbox_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line_text": "string",
    },
    "leaf_forecasts": {
        "store": "bigint",
        "dept": "bigint",
        "round_date": "date",
        "ds": "date",
        "prediction": "double",
        "p_20": "double",
        "p_80": "double",
    },
    "store_forecasts": {
        "store": "bigint",
        "round_date": "date",
        "horizon": "int",
        "ds": "date",
        "prediction": "double",
    },
    "total_forecasts": {
        "ledger": "bigint",
        "round_date": "date",
        "ds": "date",
        "prediction": "double",
    },
    "forecast_paths": {
        "store": "bigint",
        "dept": "bigint",
        "round_date": "date",
        "sample_no": "int",
        "draws": "array<float>",
    },
    "run_results": {
        "file_name": "string",
        "round_date": "date",
        "horizon": "int",
        "ds": "date",
        "store": "bigint",
        "weekly_sales": "double",
        **{
            f"{measure}_{code.lower()}": "double"
            for code in LEARNER_CODES
            for measure in ("prediction", "tuning_time")
        },
    },
    "tuned_params": {
        "save_id": "bigint",
        "saved_at": "timestamp",
        "learner": "string",
        "store": "bigint",
        "horizon": "int",
        "params": "string",
    },
}

# Map lowercased source CSV headers to canonical column names where the two differ.
HEADER_ALIASES = {
    "date": "week_end",
    "isholiday": "is_holiday",
    "type": "store_type",
    "size": "store_size",
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
