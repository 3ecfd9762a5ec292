"""Small test cases with hand-computed expected values."""

from __future__ import annotations

from math import sqrt

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.tables import sales_rows, format_week_date, week, write_tables
from tiercast.plans import exploration, ingest, model_inputs
from tiercast.settings import Settings


def run_job_for_total(spark, data_dir, job, amounts) -> list[tuple]:
    result = job(spark, write_tables(data_dir, dept_sales=sales_rows(1, 1, amounts)))
    return sorted(collect_rows(result.filter("unique_id = 'Total'").drop("unique_id")))


def test_acf_uses_series_mean_and_widens_confidence_band(spark, tmp_path):
    # The deviations from the mean are -1.5, -0.5, 0.5 and 1.5, so the sum of squares is 5.
    expected = [
        (0, 1.0, 0.0),
        (1, 0.25, 0.98),
        (2, -0.3, 0.98 * sqrt(1.125)),
        (3, -0.45, 0.98 * sqrt(1.305)),
    ]
    assert_same_rows(
        run_job_for_total(spark, tmp_path, exploration.acf, [1.0, 2.0, 3.0, 4.0]),
        expected,
    )


def test_rolling_statistics_require_full_window_and_use_sample_stddev(spark, tmp_path):
    rows = run_job_for_total(
        spark, tmp_path, exploration.rolling_mean_std, [10.0, None, -3.0, *[0.0] * 8]
    )
    expected = [
        *((week(offset), None, None) for offset in range(-10, -1)),
        (week(-1), 1.0, sqrt(10)),
        (week(0), 0.0, 0.0),
    ]
    assert_same_rows([(ds, mean, stddev) for ds, _, mean, stddev in rows], expected)


def test_zscore_outliers_use_population_stddev_and_preserve_sign(spark, tmp_path):
    # The mean is 9 and the population standard deviation is 3.
    assert_same_rows(
        run_job_for_total(
            spark, tmp_path, exploration.zscore_outliers, [*[10.0] * 9, 0.0]
        ),
        [(week(0), 0.0, -3.0)],
    )


def test_histogram_keeps_empty_bins_and_includes_max_in_last_bin(spark, tmp_path):
    rows = run_job_for_total(
        spark, tmp_path, exploration.sales_histogram, [0.0, 1.0, 5.0, 39.0, 40.0]
    )
    assert_same_rows(
        rows,
        [
            (k, 2.0 * k - 2, 2.0 * k, {1: 2, 3: 1, 20: 2}.get(k, 0))
            for k in range(1, 21)
        ],
    )


def test_covariate_histogram_uses_unit_range_for_constant_feature(spark, tmp_path):
    features = [
        (1, format_week_date(-k), temperature, 3.0, *[None] * 7, False)
        for k, temperature in enumerate([0.0, 3.0, 40.0])
    ]
    data_dir = write_tables(
        tmp_path, dept_sales=sales_rows(1, 1, [1.0, 2.0, 3.0]), store_features=features
    )
    bins = exploration.covariate_histogram(spark, data_dir).collect()
    assert sorted(
        row.bin_no for row in bins if "temperature" in tuple(row) and row.n == 1
    ) == [1, 2, 20]
    fuel_bins = sorted(
        (row.bin_low, row.bin_high, row.n) for row in bins if "fuel_price" in tuple(row)
    )
    assert (
        fuel_bins[0][0],
        fuel_bins[-1][1],
        sum(n for *_, n in fuel_bins),
    ) == pytest.approx((2.5, 3.5, 3))


def test_lag_selection_uses_exclusive_correlation_bounds(spark, tmp_path):
    # This period-3 series has r = -0.5 at lags 1 and 2, and r = 1 at lag 3.
    data_dir = write_tables(tmp_path, dept_sales=sales_rows(1, 1, [1.0, 2.0, 3.0] * 5))
    selected = model_inputs.select_lag_features(
        spark, data_dir, Settings(horizon=1, lags=3)
    )
    assert_same_rows(
        collect_rows(selected), [(1, 1, "y_lag1", -0.5), (1, 1, "y_lag2", -0.5)]
    )


def test_input_audit_counts_violations_per_check(spark, tmp_path):
    week_end = format_week_date(0)
    sales = [(1, 1, week_end, 5.0, True)] * 2
    sales += [
        (1, 1, week_end, -1.0, False),
        (1, 2, "soon", None, None),
        (7, 1, week_end, 1.0, None),
    ]
    features = [(1, week_end, *[None] * 9, False)]
    data_dir = write_tables(
        tmp_path,
        dept_sales=sales,
        store_features=features,
        stores=[(1, "A", 5), (2, "a", 5)],
    )
    counts = {
        row[:2]: row[2]
        for row in collect_rows(ingest.input_audit(spark, data_dir))
        if row[2]
    }
    single_violation_checks = [
        "invalid_date",
        "unknown_store",
        "extra_copy",
        "null_sales",
        "negative_sales",
        "no_features",
    ]
    assert counts == {
        **{("dept_sales", check): 1 for check in single_violation_checks},
        **{("dept_sales", check): 2 for check in ("repeated_key", "holiday_conflict")},
        **{("stores", check): 1 for check in ("unknown_type", "no_sales")},
    }
