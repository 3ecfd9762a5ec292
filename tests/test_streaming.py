"""Check that streaming jobs converge to the batch result regardless of arrival order or restarts."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.by_hand import node_series, reference_exponential_smoothing
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.tables import BAD_DATES, make_arrow_table, make_edge_case_tables
from tiercast.settings import Settings
from tiercast.sources.keyed_table import KeyedTable
from tiercast.sources.schemas import TABLE_SCHEMAS, to_ddl
from tiercast.streaming import jobs, jobs_sql

SOURCES = {
    jobs.stream_enrich_sales: "sales_updates",
    jobs.stream_upsert_sales: "sales_updates",
    jobs.stream_hierarchy_rollup: "dept_sales",
    jobs.stream_forecast_accuracy: "dept_sales",
    jobs.stream_series_eligibility: "dept_sales",
    jobs.stream_smoothing_forecast: "dept_sales",
}


def compute_batch_result(job, data_dir: str) -> list[tuple]:
    if job is not jobs.stream_smoothing_forecast:
        return run_sql(data_dir, getattr(jobs_sql, f"{job.__name__.upper()}_SQL"))[1]
    return [
        (int(node.removeprefix("Total/")), h, dates[-1] + timedelta(weeks=h), yhat)
        for node, (dates, y) in node_series(data_dir).items()
        if node.count("/") == 1 and len(y) >= 104
        for h, yhat in enumerate(reference_exponential_smoothing(y, 0.2, 0.1)[1], 1)
    ]


@pytest.mark.parametrize("job", SOURCES)
def test_stream_recovers_from_failure_between_write_and_commit(
    spark, awkward_dir, tmp_path: Path, monkeypatch, job
):
    table_name = SOURCES[job]
    source_dir = tmp_path / "arrivals [1]"
    source_dir.mkdir()
    rows = make_edge_case_tables()[table_name]
    settings = Settings(locations={table_name: str(source_dir)})

    def write_batch_and_run(batch_index: int):
        pq.write_table(
            make_arrow_table(table_name, rows[batch_index::3]),
            source_dir / f"{batch_index}.parquet",
        )
        return job(spark, awkward_dir, settings, tmp_path / "out")

    def write_then_fail(table, *args, original_write=KeyedTable._write):
        original_write(table, *args)
        raise OSError("stopped for the test")

    write_batch_and_run(0)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        patch.setattr(KeyedTable, "_write", write_then_fail)
        write_batch_and_run(1)
    expected = compute_batch_result(job, awkward_dir)
    assert expected
    assert_same_rows(collect_rows(write_batch_and_run(2)), expected)
    assert_same_rows(
        collect_rows(job(spark, awkward_dir, settings, tmp_path / "out")), expected
    )

    if table_name == "sales_updates":
        rejected = KeyedTable(
            spark,
            f"{tmp_path}/out/rejected_updates",
            ["update_id"],
            to_ddl(TABLE_SCHEMAS[table_name]),
        )
        assert_same_rows(
            collect_rows(rejected.read().select("week_end")),
            [(date_str,) for date_str in BAD_DATES],
        )


def test_smoothing_stream_reads_single_file(spark, small_dir):
    job = jobs.stream_smoothing_forecast
    assert_same_rows(
        collect_rows(job(spark, small_dir)), compute_batch_result(job, small_dir)
    )
