"""End-to-end tests for publishing the best forecast, including reruns."""

from __future__ import annotations
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tests.tables import make_edge_case_tables, week, write_order_lines
from tests.test_stored_outputs import read_csv_records
from tiercast.plans import reconciliation
from tiercast.plans.reconciliation import METHODS
from tiercast.settings import DEFAULTS

FAST_SETTINGS = replace(DEFAULTS, n_candidates=2, backtest_origin=week(-8))


def test_republishing_overwrites_forecast_and_reports_all_methods(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        published = reconciliation.publish_best_forecast(
            spark, awkward_dir, out_dir=tmp_path
        ).collect()
    assert spark.read.parquet(f"{tmp_path}/published/*").count() == len(published) > 0
    method_errors = read_csv_records(tmp_path / "method_errors/2012-09-28")
    adopted_by_method = {
        record["method"]: record["adopted"] == "true" for record in method_errors
    }
    assert adopted_by_method == {
        method: method == published[0].method for method in METHODS
    }
