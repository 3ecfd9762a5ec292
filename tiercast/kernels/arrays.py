"""Array helpers shared by the kernels."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def pad_rows(rows: Sequence[np.ndarray], fill_value: float = np.nan) -> np.ndarray:
    """Stack variable-length vectors into a matrix, right-padding with ``fill_value``."""
    padded = np.full((len(rows), max(map(len, rows), default=0)), fill_value)
    for padded_row, row in zip(padded, rows):
        padded_row[: len(row)] = row
    return padded


def center_values(
    values: np.ndarray, missing_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean-centered values (0 where missing), means and counts (at least 1) along the last axis."""
    centered = np.where(missing_mask, 0.0, values)
    counts = np.maximum(
        missing_mask.shape[-1] - np.count_nonzero(missing_mask, axis=-1), 1
    )
    means = centered.sum(axis=-1) / counts
    centered -= means[..., None]
    np.copyto(centered, 0.0, where=missing_mask)
    return centered, means, counts


def independent_column_mask(r_factor: np.ndarray) -> np.ndarray:
    """Flag the columns that are linearly independent of earlier columns, given R from a QR decomposition."""
    return (
        np.abs(np.diagonal(r_factor))
        > 1e-9 * np.linalg.norm(r_factor, axis=0)[: len(r_factor)]
    )
