"""Tests for per-series statistics and models against textbook reference implementations."""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pytest

from tests.by_hand import node_series
from tests.compare import assert_same_rows, collect_rows
from tests.tables import week, write_tables
from tiercast.kernels.autoregression import dickey_fuller
from tiercast.kernels.correlation import pairwise_pearson
from tiercast.operators.windows import with_seasonal_decomposition
from tiercast.plans import exploration

SMOOTHING_PARAM_GRID = [(a / 10, g / 10) for a in range(11) for g in range(11 - a)]


@pytest.fixture(params=["small_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def reference_dickey_fuller(y: np.ndarray) -> tuple:
    def fit_ols(lags: int, start: int):
        dy = np.diff(y)
        x = np.array(
            [
                [1, y[t], *(dy[t - k] for k in range(1, lags + 1))]
                for t in range(start, len(dy))
            ]
        )
        x /= np.maximum(np.abs(x).max(axis=0), 1e-300)
        coefficients, _, rank, _ = np.linalg.lstsq(x, dy[start:], rcond=1e-11)
        rss = np.sum((dy[start:] - x @ coefficients) ** 2)
        if rank < lags + 2 or rss <= 1e-18 * np.sum(dy[start:] ** 2):
            return None
        std_error = math.sqrt(rss / (len(x) - lags - 2) * np.linalg.inv(x.T @ x)[1, 1])
        return len(x) * math.log(rss / len(x)) + 2 * (lags + 2), float(
            coefficients[1] / std_error
        )

    max_lags = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - 2)
    fits = [fit_ols(lags, max_lags) for lags in range(max_lags + 1)]
    if not fits or None in fits:
        return None, None, None
    lags = fits.index(min(fits))
    t = fit_ols(lags, lags)[1]
    z = (
        2.1659 + 1.4412 * t + 0.038269 * t**2
        if t <= -1.61
        else 1.7339 + 0.93202 * t - 0.12745 * t**2 - 0.010368 * t**3
    )
    return lags, t, 0.0 if t < -18.83 else 1.0 if t > 2.74 else NormalDist().cdf(z)


def test_adf_matches_reference_implementation(spark, data_dir):
    expected = [
        (node, len(y), *reference_dickey_fuller(y))
        for node, (_, y) in node_series(data_dir).items()
    ]
    assert_same_rows(collect_rows(exploration.adf_test(spark, data_dir)), expected)


def test_adf_distinguishes_random_walk_from_noise_and_skips_degenerate_series():
    noise = np.random.default_rng(1).normal(size=300)
    assert dickey_fuller(noise)[2] < 0.01 < 0.1 < dickey_fuller(noise.cumsum())[2]
    for series in (
        np.arange(40.0),
        np.tile([1.0, 5.0, 2.0], 20),
        np.r_[np.zeros(30), 7.0],
        np.array([1.0, 4.0, 2.0]),
    ):
        assert dickey_fuller(series) == (None, None, None)


def test_pacf_solves_yule_walker_equations(spark, data_dir):
    expected = []
    for node, (_, y) in node_series(data_dir).items():
        lags = range(min(30, len(y) - 1) + 1)
        if np.ptp(y) == 0:
            expected += [(node, k, None, None) for k in lags]
            continue
        centered = y - y.mean()
        acf = np.array([centered[k:] @ centered[: len(centered) - k] for k in lags]) / (
            centered @ centered
        )
        expected.append((node, 0, 1.0, 0.0))
        for k in lags[1:]:
            toeplitz = acf[np.abs(np.subtract.outer(range(k), range(k)))]
            expected.append(
                (
                    node,
                    k,
                    float(np.linalg.solve(toeplitz, acf[1 : k + 1])[-1]),
                    1.96 / math.sqrt(len(y)),
                )
            )
    assert_same_rows(collect_rows(exploration.pacf(spark, data_dir)), expected)


def test_decomposition_with_odd_period_recovers_trend_and_seasonality(spark):
    seasonality = [3.0, -1.0, 0.0, -4.0, 2.0]
    series = spark.createDataFrame(
        [("a", week(t), 2.0 * t + seasonality[t % 5]) for t in range(10)],
        "key string, ds date, y double",
    )
    rows = (
        with_seasonal_decomposition(series, ["key"], period=5).orderBy("ds").collect()
    )
    assert [row.season for row in rows] == pytest.approx(seasonality * 2)
    assert [row.trend for row in rows] == [
        None,
        None,
        *(pytest.approx(2.0 * t) for t in range(2, 8)),
        None,
        None,
    ]


def test_pairwise_pearson_ignores_unpaired_outliers():
    with_outliers = np.array(
        [[1e9, 5.0, 5.0, 5.0, 5.0], [1e9, 5.0, 5.001, 5.002, 5.003]]
    )
    n_pairs, r = pairwise_pearson(
        with_outliers, np.array([[np.nan, 1.0, 2.0, 3.0, 4.0]]), tolerance=1e-6
    )
    assert n_pairs.tolist() == [[4], [4]]
    assert np.isnan(r[0, 0]) and r[1, 0] == pytest.approx(1)
