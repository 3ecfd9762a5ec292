"""Pearson correlations between many columns of one series, on pairwise-complete rows."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tiercast.kernels.arrays import center_values


def pairwise_pearson(
    left: np.ndarray, right: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return complete-pair counts and Pearson's r for each row of ``left`` against each row of ``right``.

    NaN marks missing values. r is NaN where either input's range over the complete pairs is at most ``tolerance``.
    """
    with np.errstate(invalid="ignore", divide="ignore"):
        (a, valid_a), (b, valid_b) = _center_with_mask(left), _center_with_mask(right)
        n_pairs = valid_a @ valid_b.T
        sum_a, sum_b = a @ valid_b.T, valid_a @ b.T
        sum_sq_a = (a * a) @ valid_b.T
        sum_sq_b = valid_a @ (b * b).T
        sum_sq_dev_a = sum_sq_a - sum_a**2 / n_pairs
        sum_sq_dev_b = sum_sq_b - sum_b**2 / n_pairs
        r = (a @ b.T - sum_a * sum_b / n_pairs) / np.sqrt(sum_sq_dev_a * sum_sq_dev_b)

        # Near-constant inputs cause catastrophic cancellation above, so recompute those pairs individually.
        min_sum_sq_dev = n_pairs * tolerance**2
        is_unstable = ~(
            (sum_sq_dev_a > 1e-6 * sum_sq_a + min_sum_sq_dev)
            & (sum_sq_dev_b > 1e-6 * sum_sq_b + min_sum_sq_dev)
        )
        r[is_unstable] = np.nan
        left_indices, right_indices = np.nonzero(
            is_unstable & (n_pairs > 1) & (sum_sq_a > 0) & (sum_sq_b > 0)
        )
        if len(left_indices):
            r[left_indices, right_indices] = _rowwise_pearson(
                left[left_indices], right[right_indices], tolerance
            )
    return n_pairs.astype(np.int64), np.clip(r, -1, 1)


def lags_in_band(
    columns: np.ndarray,
    horizon: int,
    lags: int,
    low: float,
    high: float,
    tolerance: float,
) -> tuple[list[np.ndarray], ...]:
    """Select the lag features whose correlation with the target, ``columns[0]``, satisfies low < |r| < high.

    Return the column indices, lags and r for each horizon h. Candidate lags range from h to h + lags - 1,
    and the target's first h + lags - 1 rows are excluded.
    """
    n_columns, n_rows = columns.shape
    max_lag = horizon + lags - 1
    padded = np.hstack([np.full((n_columns, max_lag), np.nan), columns[:, :-1]])
    lagged = sliding_window_view(padded, n_rows, axis=1)[:, ::-1].reshape(-1, n_rows)
    target_mask = np.arange(n_rows) >= np.arange(lags, lags + horizon)[:, None]
    _, r = pairwise_pearson(
        np.where(target_mask, columns[0], np.nan), lagged, tolerance
    )
    selections = []
    for min_lag, r_by_lag in enumerate(r.reshape(horizon, n_columns, max_lag), start=1):
        candidate_r = r_by_lag[:, min_lag - 1 : min_lag - 1 + lags]
        col_indices, offsets = np.nonzero(
            (np.abs(candidate_r) > low) & (np.abs(candidate_r) < high)
        )
        selections.append(
            (
                col_indices.astype(np.int32),
                (min_lag + offsets).astype(np.int32),
                candidate_r[col_indices, offsets],
            )
        )
    return tuple(map(list, zip(*selections)))


def _center_with_mask(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    missing_mask = np.isnan(values)
    return center_values(values, missing_mask)[0], (~missing_mask).astype(float)


def _rowwise_pearson(
    left: np.ndarray, right: np.ndarray, tolerance: float
) -> np.ndarray:
    paired = np.where(np.isnan(left + right), np.nan, [left, right])
    both_vary = (
        np.fmax.reduce(paired, axis=2) - np.fmin.reduce(paired, axis=2) > tolerance
    ).all(axis=0)
    a, b = (_center_with_mask(values)[0] for values in paired)
    return np.where(
        both_vary,
        (a * b).sum(axis=1) / np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1)),
        np.nan,
    )
