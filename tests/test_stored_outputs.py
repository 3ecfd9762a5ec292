"""Tests for the jobs' side outputs and rerun behavior."""

from __future__ import annotations

import csv
import json
from collections import defaultdict
from dataclasses import replace
from pathlib import Path

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows, run_sql
from tests.tables import BAD_DATES, make_edge_case_tables, write_tables
from tiercast import cli
from tiercast.plans import (
    exploration,
    exploration_sql,
    ingest,
    model_inputs,
    preparation,
    reconciliation,
    restatements,
    structure,
)
from tiercast.plans.inputs_sql import NODES
from tiercast.plans.preparation_sql import PREPARE_PANEL_SQL
from tiercast.plans.reconciliation_sql import RECONCILE_ALL_SQL
from tiercast.plans.restatements_sql import MERGE_SALES_UPDATES_SQL
from tiercast.plans.structure_sql import INELIGIBLE_SERIES_SQL
from tiercast.settings import DEFAULTS
from tiercast.sources.keyed_table import KeyedTable
from tiercast.sources.schemas import TABLE_SCHEMAS

HEADERS = {
    "dept_sales": ["Store", "Dept", "Date", "Weekly_Sales", "IsHoliday"],
    "store_features": list(TABLE_SCHEMAS["store_features"]),
    "stores": ["Store", "Type", "Size"],
}


def read_manifest(directory: Path) -> dict:
    return json.loads((directory / "run.json").read_text())


def read_csv_records(directory: Path, separator: str = ";") -> list[dict]:
    parts = (path.read_text().splitlines() for path in sorted(directory.glob("*.csv")))
    return [
        record
        for lines in parts
        for record in csv.DictReader(lines, delimiter=separator)
    ]


def test_panel_from_csv_files_matches_panel_from_tables(spark, tmp_path):
    tables = {
        name: [
            row for row in make_edge_case_tables()[name] if "31/08/2012\n" not in row
        ]
        for name in HEADERS
    }
    args = ["prepare_panel", "--data", str(tmp_path), "--out", str(tmp_path / "out")]
    for name, rows in tables.items():
        with open(tmp_path / f"{name} export.csv", "w", newline="") as file:
            csv.writer(file).writerows(
                [
                    HEADERS[name],
                    *(["NA" if v is None else v for v in row] for row in rows),
                ]
            )
        args += ["--input", f"{name}={file.name}"]
    cli.main(args)
    cli.main(args)

    panel = spark.read.parquet(f"{tmp_path}/out/panel")
    assert_matches_sql(
        panel, write_tables(tmp_path / "tables", **tables), PREPARE_PANEL_SQL
    )
    assert panel.count() + read_manifest(tmp_path / "out")["figures"][
        "rejected_dept_sales"
    ] == len(tables["dept_sales"])


def test_csv_source_routes_lines_to_typed_tables_or_quarantine(
    spark, awkward_dir, tmp_path
):
    validation_results = ingest.csv_source(
        spark, awkward_dir, out_dir=tmp_path
    ).collect()
    invalid_ids = {row.line_id for row in validation_results if not row.ok}
    quarantine = spark.read.parquet(f"{tmp_path}/quarantine").drop("kind")
    assert_same_rows(
        collect_rows(quarantine),
        [
            line
            for line in make_edge_case_tables()["inbox_lines"]
            if line[0] in invalid_ids
        ],
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/stores")),
        [(1, "a b", None), (2, None, 2**31 - 1)],
    )
    assert [
        spark.read.parquet(f"{tmp_path}/{name}").count()
        for name in ("dept_sales", "store_features")
    ] == [5, 1]


def test_exported_forecasts_round_trip_losslessly(spark, awkward_dir):
    rows = ingest.csv_sink(spark, awkward_dir).collect()
    query = """SELECT DISTINCT round_date, ds, store || '_' || dept, store, dept, prediction, p_20, p_80
        FROM leaf_forecasts"""
    assert_same_rows(
        [row[:-1] for row in rows], run_sql(awkward_dir, query)[1], tolerance=0
    )
    for row in rows:
        numeric_fields = [
            "" if value is None else str(value).replace(".", ",") for value in row[5:8]
        ]
        assert row.line_text == ";".join(
            [str(row.round_date), str(row.ds), row.series_key, *numeric_fields]
        )


def test_numeric_downcast_preserves_rows(spark, small_dir, tmp_path):
    for downcast in ingest.numeric_downcast(
        spark, small_dir, out_dir=tmp_path
    ).collect():
        stored = spark.read.parquet(f"{tmp_path}/{downcast.table_name}")
        assert (downcast.column_name, downcast.narrow_type) in stored.dtypes
    downcast_sales = spark.read.parquet(f"{tmp_path}/dept_sales").selectExpr(
        "store", "dept", "week_end", "weekly_sales is null as gap"
    )
    assert_matches_sql(
        downcast_sales,
        small_dir,
        "SELECT store, dept, week_end, weekly_sales IS NULL AS gap FROM dept_sales",
    )


def test_dense_panel_is_partitioned_by_train_validation_split(
    spark, awkward_dir, tmp_path
):
    preparation.densify_panel(spark, awkward_dir, out_dir=tmp_path)
    train, valid = (
        spark.read.parquet(f"{tmp_path}/dense_panel/split_name={name}").collect()
        for name in ("train", "valid")
    )
    assert (
        max(row.ds for row in train)
        == DEFAULTS.backtest_origin
        < min(row.ds for row in valid)
    )


def test_store_weeks_output_matches_selected_features(spark, awkward_dir, tmp_path):
    selection = model_inputs.drop_constant_features(
        spark, awkward_dir, out_dir=tmp_path
    )
    selected_features = selection.filter("kept").select("store", "feature")
    stored = spark.read.parquet(f"{tmp_path}/store_weeks")
    assert_same_rows(
        collect_rows(
            stored.filter("feature <> 'y'").select("store", "feature").distinct()
        ),
        collect_rows(selected_features),
    )
    sales_query = f"WITH {NODES} SELECT store, ds, y AS value FROM training WHERE node_level = 'store'"
    assert_matches_sql(
        stored.filter("feature = 'y'").drop("feature"), awkward_dir, sales_query
    )


def test_filter_series_writes_ineligible_leaf_forecasts(spark, awkward_dir, tmp_path):
    structure.filter_series(spark, awkward_dir, out_dir=tmp_path)
    query = f"SELECT DISTINCT * FROM leaf_forecasts SEMI JOIN ({INELIGIBLE_SERIES_SQL}) USING (round_date, store, dept)"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/ineligible_forecasts").select(
            *TABLE_SCHEMAS["leaf_forecasts"]
        ),
        awkward_dir,
        query,
    )


def test_restatements_are_idempotent_and_independent_of_batching(
    spark, awkward_dir, tmp_path
):
    tables = make_edge_case_tables()
    for run_index, batch_index in enumerate([0, 1, 0]):
        data_dir = write_tables(
            tmp_path / str(run_index),
            dept_sales=tables["dept_sales"],
            sales_updates=tables["sales_updates"][batch_index::2],
        )
        affected_rows = restatements.refresh_hierarchy_totals(
            spark, data_dir, out_dir=tmp_path / "out"
        ).collect()
    assert affected_rows and all(row.y_before == row.y_after for row in affected_rows)
    assert_matches_sql(
        restatements.merge_sales_updates(spark, data_dir, out_dir=tmp_path / "out"),
        awkward_dir,
        MERGE_SALES_UPDATES_SQL,
    )

    totals = KeyedTable(
        spark,
        f"{tmp_path}/out/totals",
        ["unique_id", "ds"],
        "unique_id string, store bigint, ds date, y double",
    )
    totals_query = f"SELECT store, ds, sum(y) AS y FROM ({MERGE_SALES_UPDATES_SQL}) GROUP BY ds, ROLLUP (store)"
    assert_matches_sql(totals.read().drop("unique_id"), awkward_dir, totals_query)


def test_updates_with_invalid_dates_are_quarantined(spark, awkward_dir, tmp_path):
    restatements.merge_sales_updates(spark, awkward_dir, out_dir=tmp_path)
    assert {
        row.week_end
        for row in spark.read.parquet(f"{tmp_path}/rejected_updates").collect()
    } == set(BAD_DATES)


def test_explore_panel_writes_diagnostics_for_top_three_series(
    spark, awkward_dir, tmp_path
):
    exploration.explore_panel(spark, awkward_dir, out_dir=tmp_path)
    non_root_filter = "unique_id IN ('Total/1', 'Total/1/1_1')"
    top_series_filter = f"{non_root_filter} OR unique_id = 'Total'"
    reference_queries = {
        "rolling_statistics": (exploration_sql.ROLLING_MEAN_STD_SQL, top_series_filter),
        "sales_histograms": (exploration_sql.SALES_HISTOGRAM_SQL, top_series_filter),
        "outliers": (exploration_sql.ZSCORE_OUTLIERS_SQL, top_series_filter),
        "autocorrelations": (exploration_sql.ACF_SQL, top_series_filter),
        "changes": (exploration_sql.DIFF_PCT_CHANGE_SQL, "unique_id = 'Total'"),
        "change_correlations": (
            exploration_sql.CHANGE_LAG_CORRELATION_SQL,
            "unique_id = 'Total'",
        ),
        "covariate_histograms": (exploration_sql.COVARIATE_HISTOGRAM_SQL, "store = 1"),
        "correlation_matrices": (
            exploration_sql.CORRELATION_MATRIX_SQL,
            non_root_filter,
        ),
        "persistent_correlates": (
            exploration_sql.PERSISTENT_CORRELATES_SQL,
            non_root_filter,
        ),
        "lead_profiles": (
            exploration_sql.LEAD_CORRELATION_PROFILE_SQL,
            non_root_filter,
        ),
    }
    for name, (sql, condition) in reference_queries.items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}"),
            awkward_dir,
            f"SELECT * FROM ({sql}) WHERE {condition}",
        )
    for name, job in (
        ("stationarity", exploration.adf_test),
        ("partial_autocorrelations", exploration.pacf),
    ):
        assert_same_rows(
            collect_rows(spark.read.parquet(f"{tmp_path}/{name}")),
            collect_rows(job(spark, awkward_dir).filter(top_series_filter)),
        )


def test_reconciliation_writes_backtest_future_and_node_counts(
    spark, awkward_dir, tmp_path
):
    nodes_by_origin = defaultdict(list)
    for row in reconciliation.reconcile_all(
        spark, awkward_dir, out_dir=tmp_path
    ).collect():
        nodes_by_origin[str(row.round_date)].append(row.unique_id)
    for name, origin in (
        ("reconciled_backtest", "2012-08-03"),
        ("reconciled_future", "2012-09-28"),
    ):
        assert sorted(
            record["unique_id"] for record in read_csv_records(tmp_path / name)
        ) == sorted(nodes_by_origin[origin])
    eligible_series = structure.filter_series(spark, awkward_dir)
    history_counts = (
        eligible_series.select("round_date", "unique_id")
        .distinct()
        .groupBy("round_date")
        .count()
    )
    counts = {
        (
            record["round_date"],
            int(record["history_nodes"]),
            int(record["forecast_nodes"]),
        )
        for record in read_csv_records(tmp_path / "node_counts")
    }
    assert counts == {
        (str(origin), n, len(set(nodes_by_origin[str(origin)])))
        for origin, n in history_counts.collect()
    }
