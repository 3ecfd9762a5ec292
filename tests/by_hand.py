"""Plain-Python reference implementations shared by several test modules."""

from __future__ import annotations

import numpy as np

from tests.compare import run_sql
from tiercast.plans.inputs_sql import NODES


def node_series(
    data_dir: str, source: str = "series"
) -> dict[str, tuple[list, np.ndarray]]:
    _, rows = run_sql(
        data_dir,
        f"WITH {NODES} SELECT unique_id, list(ds ORDER BY ds), list(y ORDER BY ds) FROM {source} GROUP BY 1",
    )
    return {node: (dates, np.array(values)) for node, dates, values in rows}


def reference_exponential_smoothing(
    y, alpha: float, gamma: float, first_row: int = 52
) -> tuple[float, list[float]]:
    level = sum(y[:52]) / 52
    seasonals = [value - level for value in y[:52]]
    sse = 0.0
    for t in range(first_row, len(y)):
        error = y[t] - level - seasonals[t % 52]
        level, seasonals[t % 52], sse = (
            level + alpha * error,
            seasonals[t % 52] + gamma * error,
            sse + error**2,
        )
    return float(sse), [
        float(level + seasonals[(len(y) + step) % 52]) for step in range(8)
    ]
