"""Least-squares autoregressive models for a single series."""

from __future__ import annotations

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from numpy.polynomial.polynomial import polyval

from tiercast.kernels.arrays import independent_column_mask

# MacKinnon's (1994) response surface for the Dickey-Fuller statistic with a constant: its valid
# range, the cutoff between the small-p and large-p polynomials, and their coefficients.
_TAU_MIN = -18.83
_TAU_DIVIDE = -1.61
_TAU_MAX = 2.74
_SMALL_P_COEFFS = (2.1659, 1.4412, 0.038269)
_LARGE_P_COEFFS = (1.7339, 0.93202, -0.12745, -0.010368)


def dickey_fuller(y: np.ndarray) -> tuple[int | None, float | None, float | None]:
    """Run the augmented Dickey-Fuller test, selecting the lag order by minimum AIC.

    Return the lag order, test statistic and p-value. All three are None for a degenerate series.
    """
    max_lags = min(math.ceil(12 * (len(y) / 100) ** 0.25), len(y) // 2 - 2)
    if max_lags < 0:
        return None, None, None
    # The candidate models are nested, so one QR decomposition gives all their residual sums of squares.
    full_matrix = _build_adf_matrix(y, max_lags)
    r_factor = np.linalg.qr(full_matrix, mode="r")
    if not independent_column_mask(r_factor).all():
        return None, None, None
    rss = np.cumsum(r_factor[::-1, -1] ** 2)[::-1][2:]
    lags = int(np.argmin(len(full_matrix) * np.log(rss) + 2 * np.arange(max_lags + 1)))

    # Make the lagged level the last regressor so its t-statistic can be computed directly from R.
    selected_matrix = _build_adf_matrix(y, lags)[:, [0, *range(2, lags + 2), 1, -1]]
    (diagonal, projection), (_, residual) = np.linalg.qr(selected_matrix, mode="r")[
        -2:, -2:
    ]
    tau = float(
        np.sign(diagonal)
        * projection
        / abs(residual)
        * math.sqrt(len(selected_matrix) - lags - 2)
    )
    return lags, tau, _mackinnon_p_value(tau)


def recursive_forecast(y: np.ndarray, lags: int, horizon: int) -> np.ndarray | None:
    """Fit an AR(``lags``) model with an intercept and forecast recursively. Return None if the fit is not unique."""
    if len(y) <= 2 * lags:
        return None
    windows = sliding_window_view(y, lags + 1)
    r_factor = np.linalg.qr(
        np.column_stack([np.ones(len(windows)), windows]), mode="r"
    )[: lags + 1]
    if not independent_column_mask(r_factor).all():
        return None
    coeffs = np.linalg.solve(r_factor[:, :-1], r_factor[:, -1])
    extended_y = np.concatenate([y[-lags:], np.empty(horizon)])
    for step in range(horizon):
        extended_y[lags + step] = (
            coeffs[0] + coeffs[1:] @ extended_y[step : step + lags]
        )
    return extended_y[lags:]


def _build_adf_matrix(y: np.ndarray, lags: int) -> np.ndarray:
    """Build the ADF matrix: intercept, lagged level, ``lags`` lagged differences, then the current difference."""
    differences = sliding_window_view(np.diff(y), lags + 1)[:, ::-1]
    return np.column_stack(
        [
            np.ones(len(differences)),
            y[lags:-1] - y[lags],
            differences[:, 1:],
            differences[:, 0],
        ]
    )


def _mackinnon_p_value(tau: float) -> float:
    if not _TAU_MIN <= tau <= _TAU_MAX:
        return float(tau > 0)
    return 0.5 * math.erfc(
        -polyval(tau, _SMALL_P_COEFFS if tau <= _TAU_DIVIDE else _LARGE_P_COEFFS)
        / math.sqrt(2)
    )
