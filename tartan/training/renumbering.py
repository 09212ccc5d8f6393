"""Relabel a retrained model's clusters so that as many rows as possible keep their previous label."""

import numpy as np


def _solve_assignment(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run the Hungarian algorithm on a square integer cost matrix.

    Returns the row matched to each column and a mask of the tight edges, the only pairs an optimal matching can use.
    """
    size = len(costs)
    row_potentials = np.zeros(size, np.int64)
    col_potentials = np.zeros(size, np.int64)
    row_by_col = np.full(size + 1, -1)
    for unmatched_row in range(size):
        # Search for the shortest augmenting path, starting from a sentinel column.
        column, row_by_col[size] = size, unmatched_row
        slack = np.full(size, np.iinfo(np.int64).max)
        predecessors = np.zeros(size, np.int64)
        is_visited = np.zeros(size + 1, dtype=bool)
        while row_by_col[column] >= 0:
            is_visited[column], row = True, row_by_col[column]
            unvisited = np.flatnonzero(~is_visited)
            reduced_costs = costs[row] - row_potentials[row] - col_potentials
            improved = unvisited[reduced_costs[unvisited] < slack[unvisited]]
            slack[improved], predecessors[improved] = reduced_costs[improved], column
            column = unvisited[slack[unvisited].argmin()]
            delta = slack[column]
            row_potentials[row_by_col[is_visited]] += delta
            col_potentials[is_visited[:size]] -= delta
            slack[unvisited] -= delta
        while column != size:
            row_by_col[column], column = (
                row_by_col[predecessors[column]],
                predecessors[column],
            )
    return row_by_col[:size], costs == row_potentials[:, None] + col_potentials


def match_cluster_labels(overlap_counts: np.ndarray) -> np.ndarray:
    """Return a unique label for each new cluster, given the contingency table of new clusters by old labels.

    Maximizes the number of rows that keep their label. Ties are broken by giving cluster 0 the lowest possible
    label, then cluster 1, and so on. If there are more new clusters than old labels, the label range is extended.
    """
    n_clusters = len(overlap_counts)
    size = max(overlap_counts.shape)
    cluster_by_label, is_tight = _solve_assignment(
        -np.pad(overlap_counts, [(0, size - dim) for dim in overlap_counts.shape])
    )
    for cluster in range(n_clusters):
        # A later cluster can release its label if it can switch to this cluster's label or to another released one.
        current_label = int(np.flatnonzero(cluster_by_label == cluster)[0])
        next_label, available = np.full(size, -1), [current_label]
        for label in available:
            released = np.flatnonzero(
                (cluster_by_label > cluster)
                & (next_label < 0)
                & is_tight[cluster_by_label, label]
            )
            next_label[released] = label
            available += released.tolist()
        label, pending_cluster = (
            min(label for label in available if is_tight[cluster, label]),
            cluster,
        )
        while label >= 0:
            cluster_by_label[label], pending_cluster, label = (
                pending_cluster,
                cluster_by_label[label],
                next_label[label],
            )
    return np.argsort(cluster_by_label)[:n_clusters]
