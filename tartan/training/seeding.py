"""k-means on a bounded sample, used to initialise models and to build the cells of an index."""

import numpy as np

from tartan.functions.batches import DenseRows, compute_cluster_totals, sq_norms
from tartan.training.passes import ClusterTotals

LLOYD_STEPS, TRIALS_PER_CENTRE = 10, 4


def init_kmeans_plus_plus(
    points: np.ndarray, n_centres: int, rng: np.random.Generator
) -> ClusterTotals:
    """Seed centres with greedy k-means++, refine them with Lloyd's algorithm, and return the cluster totals.

    Some centres are duplicates if there are too few distinct points.
    """
    centre_indexes = [rng.integers(len(points))]
    with np.errstate(over="ignore", invalid="ignore"):
        min_sq_dists = sq_norms(points - points[centre_indexes[0]])
        for _ in range(n_centres - 1):
            cum_weights = np.cumsum(min_sq_dists)
            trials = np.searchsorted(
                cum_weights, rng.random(TRIALS_PER_CENTRE) * cum_weights[-1]
            ).clip(max=len(points) - 1)
            trial_sq_dists = [
                np.minimum(min_sq_dists, sq_norms(points - points[trial]))
                for trial in trials
            ]
            best = np.argmin([sq_dists.sum() for sq_dists in trial_sq_dists])
            min_sq_dists = trial_sq_dists[best]
            centre_indexes.append(trials[best])
        centres = points[centre_indexes]
        for _ in range(LLOYD_STEPS):
            totals = ClusterTotals(
                centres, compute_cluster_totals(DenseRows(points), centres)
            )
            centres = np.nan_to_num(totals.means)
    return totals
