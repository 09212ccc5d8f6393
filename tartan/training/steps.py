"""Model update steps that compute prototypes and column clusters from one pass's totals, not from the full data."""

import numpy as np

from tartan.errors import InvalidSettings
from tartan.functions.batches import TIE_TOLERANCE, argmin_with_tolerance, iter_slices
from tartan.models import UnitMap
from tartan.training.passes import ClusterTotals
from tartan.training.settings import FitSettings

KERNEL_SIGNS = {"exponential": -1, "inverse": 1}


def assign_col_clusters(totals: ClusterTotals, prototypes: np.ndarray) -> np.ndarray:
    """Assign each column to the cluster whose prototypes minimise its squared error.

    The error for a prototype decomposes into the cells' sum of squared deviations from their mean, plus
    their count times the squared difference between that mean and the prototype.
    """
    means = totals.means
    within_sse = np.maximum(
        totals.errors - totals.counts * np.square(means - totals.centres), 0
    ).sum(axis=0)
    assignments = []
    for chunk in iter_slices(len(within_sse), prototypes.size):
        costs = np.einsum(
            "kc,kcl->cl",
            totals.counts[:, chunk],
            np.square(means[:, chunk, None] - prototypes[:, None]),
        )
        assignments.append(
            argmin_with_tolerance(costs + within_sse[chunk, None], TIE_TOLERANCE)
        )
    return np.concatenate(assignments)


def compute_block_prototypes(
    totals: ClusterTotals,
    col_clusters: np.ndarray,
    n_col_clusters: int,
    settings: FitSettings,
    iteration: int,
) -> np.ndarray:
    """Compute each block's prototype as the mean of all cells, kernel-weighted by the grid distance between blocks."""
    sums, counts = (
        np.array([np.bincount(col_clusters, row, n_col_clusters) for row in table])
        for table in (totals.sums, totals.counts)
    )
    if settings.kernel == "hard":
        return _safe_divide(sums, counts, sums.sum() / counts.sum())

    nonempty_rows = np.flatnonzero(counts.any(axis=1))
    nonempty_cols = np.flatnonzero(counts.any(axis=0))
    row_dists = _pairwise_distances(np.arange(len(sums)), nonempty_rows)
    col_dists = _pairwise_distances(np.arange(n_col_clusters), nonempty_cols)
    nonempty_totals = np.stack([sums, counts])[:, nonempty_rows][:, :, nonempty_cols]
    if callable(settings.kernel):
        weights = _custom_kernel_weights(settings, iteration, sum(sums.shape) - 1)
        weighted_totals = sum(
            (row_dists == dist) @ nonempty_totals @ weights[dist + col_dists].T
            for dist in range(row_dists.max() + 1)
        )
    else:
        sign = KERNEL_SIGNS[settings.kernel]
        temperature = settings.temperature(iteration)
        weighted_totals = (
            _exponential_weights(sign * row_dists, temperature)
            @ nonempty_totals
            @ _exponential_weights(sign * col_dists, temperature).T
        )
    return _safe_divide(*weighted_totals, 0.0)


def compute_smoothed_points(
    totals: ClusterTotals, unit_map: UnitMap, temperature: float
) -> np.ndarray:
    """Compute each unit's mean of all rows, weighted by exp(-d/T), where d is the Manhattan distance between units."""
    nonempty_units = np.flatnonzero(totals.sizes)
    points = []
    for chunk in iter_slices(unit_map.n_units, len(nonempty_units)):
        dists = sum(
            _pairwise_distances(coords[chunk], coords[nonempty_units])
            for coords in (unit_map.grid_rows, unit_map.grid_cols)
        )
        weights = _exponential_weights(-dists, temperature)
        points.append(
            weights
            @ totals.sums[nonempty_units]
            / (weights @ totals.counts[nonempty_units])
        )
    return np.concatenate(points)


def _pairwise_distances(targets: np.ndarray, sources: np.ndarray) -> np.ndarray:
    return np.abs(targets[:, None] - sources)


def _exponential_weights(signed_dists: np.ndarray, temperature: float) -> np.ndarray:
    """Return exp(d/T), scaled to a maximum of 1 per target to avoid overflow without changing the weighted mean."""
    with np.errstate(over="ignore"):
        return np.exp(
            (signed_dists - signed_dists.max(axis=1, keepdims=True)) / temperature
        )


def _custom_kernel_weights(
    settings: FitSettings, iteration: int, n_distances: int
) -> np.ndarray:
    weights = np.array(
        [
            settings.kernel(dist, iteration, settings.iterations)
            for dist in range(n_distances)
        ],
        float,
    )
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise InvalidSettings("a weight rule must give finite weights of 0 or more")
    return weights


def _safe_divide(sums: np.ndarray, weights: np.ndarray, fallback: float) -> np.ndarray:
    return np.divide(
        sums, weights, out=np.full(sums.shape, fallback), where=weights > 0
    )
