"""Check that the approximate jobs stay within their error bounds."""

from __future__ import annotations

import numpy as np
import pytest

from tests.compare import collect_rows, run_sql
from tiercast.plans import exploration, structure
from tiercast.plans.inputs_sql import SALES, STORE_ID
from tiercast.plans.structure_sql import EXACT_ACTIVE_SERIES_SQL


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_percentile_rank_error_is_within_one_percent(spark, data_dir):
    query = f"""WITH {SALES} SELECT coalesce({STORE_ID}, 'Total'), list(y)
        FROM sales WHERE y IS NOT NULL GROUP BY ROLLUP (store)"""
    sales_by_node = dict(run_sql(data_dir, query)[1])
    rows = collect_rows(exploration.approx_sales_percentiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (node, len(values)) for node, values in sales_by_node.items()
    )
    for node, n, *estimates in rows:
        for quantile, estimate in zip((0.2, 0.5, 0.8), estimates, strict=True):
            assert (
                np.less(sales_by_node[node], estimate).sum()
                <= (quantile + 0.01) * n + 1
            )
            assert (
                np.less_equal(sales_by_node[node], estimate).sum()
                >= (quantile - 0.01) * n - 1
            )


def test_approx_active_series_counts_are_within_five_percent(spark, data_dir):
    estimated = sorted(collect_rows(structure.approx_active_series(spark, data_dir)))
    exact = sorted(run_sql(data_dir, EXACT_ACTIVE_SERIES_SQL)[1])
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert all(
        actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
        for actual, expected in zip(estimated, exact)
    )
