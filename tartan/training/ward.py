"""Agglomerative clustering with Ward linkage, using only each cluster's size and sum."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tartan.functions.batches import LARGE_FLOAT, TIE_TOLERANCE, sq_norms


class Merge(NamedTuple):
    """A merge of cluster `absorbed` into `kept`, with merged size `n_rows` and increase in squared error `cost`."""

    kept: int
    absorbed: int
    n_rows: int
    cost: float


def iter_ward_merges(
    sizes: np.ndarray, sums: np.ndarray, n_clusters: int = 1
) -> Iterator[Merge]:
    """Repeatedly merge the lowest-cost pair of clusters until `n_clusters` remain, yielding each merge.

    Merging clusters of sizes p and q costs p * q / (p + q) * (squared distance between their means), and the result
    keeps the lower index. Costs within `TIE_TOLERANCE` of the minimum are ties, broken by the lowest first index and
    then the lowest second. No pairwise cost matrix is stored: each cluster caches its nearest higher-indexed
    neighbour, and searches again only when one of the two is merged.
    """
    sizes, sums = sizes.astype(float), sums.copy()
    means = sums / sizes[:, None]
    is_active = np.ones(len(sizes), dtype=bool)
    min_costs = np.full(len(sizes), np.inf)
    nearest = np.arange(len(sizes))

    def compute_merge_costs(cluster: int, others: slice) -> np.ndarray:
        weights = sizes[cluster] * sizes[others] / (sizes[cluster] + sizes[others])
        with np.errstate(over="ignore", invalid="ignore"):
            costs = weights * sq_norms(means[others] - means[cluster])
        return np.where(is_active[others], np.fmin(costs, LARGE_FLOAT), np.inf)

    def update_nearest(cluster: int) -> None:
        later_costs = np.append(
            compute_merge_costs(cluster, slice(cluster + 1, None)), np.inf
        )
        min_costs[cluster], nearest[cluster] = (
            later_costs.min(),
            cluster + 1 + later_costs.argmin(),
        )

    for cluster in range(len(sizes)):
        update_nearest(cluster)
    for _ in range(len(sizes) - n_clusters):
        tie_threshold = min_costs.min() * (1 + TIE_TOLERANCE)
        target = int((min_costs <= tie_threshold).argmax())
        later_costs = compute_merge_costs(target, slice(target + 1, None))
        source = (
            target
            + 1
            + int((later_costs <= max(tie_threshold, later_costs.min())).argmax())
        )
        sizes[target] += sizes[source]
        sums[target] += sums[source]
        means[target], is_active[source], min_costs[source] = (
            sums[target] / sizes[target],
            False,
            np.inf,
        )
        yield Merge(
            target, source, int(sizes[target]), float(later_costs[source - target - 1])
        )

        for cluster in {
            target,
            *np.flatnonzero(is_active & np.isin(nearest, (target, source))).tolist(),
        }:
            update_nearest(cluster)
        earlier_costs = compute_merge_costs(target, slice(target))
        improved = np.flatnonzero(earlier_costs < min_costs[:target])
        min_costs[improved], nearest[improved] = earlier_costs[improved], target
