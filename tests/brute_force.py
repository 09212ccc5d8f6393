"""Brute-force, single-machine reference implementations used to verify the library."""

from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def cells_of(row: dict) -> np.ndarray:
    return np.array(row["features"] or [], dtype=float)


def filter_complete_rows(
    rows: list[dict], width: int = 40
) -> tuple[list[dict], np.ndarray]:
    """Return the rows with exactly `width` features, all finite, and their feature matrix."""
    complete_rows = [
        row
        for row in rows
        if len(cells_of(row)) == width and np.isfinite(cells_of(row)).all()
    ]
    return complete_rows, np.array([row["features"] for row in complete_rows]).reshape(
        -1, width
    )


def load_observations(data_dir: str) -> tuple[list[dict], np.ndarray]:
    return filter_complete_rows(read_table(data_dir, "observations"))


def load_messages(data_dir: str) -> tuple[list[dict], np.ndarray]:
    deduplicated = {
        row["arrival_id"]: row
        for row in read_table(data_dir, "row_arrivals")
        if not row["withdrawn"]
    }
    return filter_complete_rows(list(deduplicated.values()))


def load_usage_matrix(data_dir: str) -> np.ndarray:
    col_indexes = {
        row["col_id"]: row["col_index"]
        for row in read_table(data_dir, "sparse_columns")
    }
    rows = defaultdict(lambda: np.zeros(len(col_indexes)))
    for entry in read_table(data_dir, "cell_entries"):
        if (
            entry["col_id"] in col_indexes
            and entry["amount"] is not None
            and np.isfinite(entry["amount"])
        ):
            rows[entry["row_id"]][col_indexes[entry["col_id"]]] += entry["amount"]
    return np.array(list(rows.values()))


def state(data_dir: str, name: str) -> tuple[np.ndarray, np.ndarray]:
    [row] = [
        row for row in read_table(data_dir, "block_models") if row["model_name"] == name
    ]
    return np.array(row["prototypes"]), np.array(row["col_clusters"])


def units(data_dir: str, name: str) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return a map's unit ids, grid positions and points, ordered by unit id."""
    rows = sorted(
        (row for row in read_table(data_dir, "map_units") if row["map_name"] == name),
        key=lambda r: r["unit_id"],
    )
    grid_positions = np.array([(row["grid_row"], row["grid_col"]) for row in rows])
    return (
        [row["unit_id"] for row in rows],
        grid_positions,
        np.array([row["point"] for row in rows]),
    )


def argmin_with_tolerance(costs: np.ndarray, tolerance: float = 1e-9) -> np.ndarray:
    return np.array(
        [np.flatnonzero(row <= row.min() * (1 + tolerance))[0] for row in costs],
        dtype=int,
    )


def distances(matrix: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.nansum((matrix - centroid) ** 2, axis=1) for centroid in centroids]
    )


def assign_row_clusters(
    matrix: np.ndarray, prototypes: np.ndarray, col_clusters: np.ndarray
) -> np.ndarray:
    return argmin_with_tolerance(distances(matrix, prototypes[:, col_clusters]))


def squared_error(matrix: np.ndarray, prototypes, col_clusters) -> float:
    return float(
        distances(matrix, np.array(prototypes)[:, col_clusters]).min(axis=1).sum()
    )


def temperature(
    iteration: int, iterations: int, t_max: float = 8.0, t_min: float = 0.9
) -> float:
    return t_max * (t_min / t_max) ** (iteration / iterations)


def weighted_means(
    matrix, row_clusters, col_clusters, shape, weight_fn, fill_value: float
) -> np.ndarray:
    means = np.empty(shape)
    observed = ~np.isnan(matrix)
    for block in np.ndindex(shape):
        weights = weight_fn(
            (
                np.abs(row_clusters - block[0])[:, None]
                + np.abs(col_clusters - block[1])
            )[observed]
        )
        means[block] = (
            weights @ matrix[observed] / weights.sum() if weights.any() else fill_value
        )
    return means


def iter_training_states(
    matrix,
    start,
    kernel="exponential",
    step_order="four_step",
    iterations=10,
    t_max=8.0,
    t_min=0.9,
):
    """Yield (prototypes, column clusters) after every iteration."""
    prototypes, col_clusters = start

    def compute_kernel_weights(grid_distances):
        if callable(kernel):
            return np.array(
                [
                    kernel(d, iteration, iterations)
                    for d in range(grid_distances.max() + 1)
                ]
            )[grid_distances]
        if kernel == "hard":
            return 1.0 * (grid_distances == 0)
        exponents = (
            grid_distances if kernel == "inverse" else -grid_distances
        ) / temperature(iteration, iterations, t_max, t_min)
        return np.exp(exponents - exponents.max())

    def compute_prototypes():
        fill_value = np.nanmean(matrix) if kernel == "hard" else 0.0
        return weighted_means(
            matrix,
            row_clusters,
            col_clusters,
            prototypes.shape,
            compute_kernel_weights,
            fill_value,
        )

    for iteration in range(iterations):
        row_clusters = assign_row_clusters(matrix, prototypes, col_clusters)
        if step_order == "four_step":
            prototypes = compute_prototypes()
        col_clusters = argmin_with_tolerance(
            distances(matrix.T, prototypes[row_clusters].T)
        )
        if step_order == "columns_first":
            row_clusters = assign_row_clusters(matrix, prototypes, col_clusters)
        prototypes = compute_prototypes()
        yield prototypes, col_clusters


def cocluster(matrix, start, **settings):
    return [start, *iter_training_states(matrix, start, **settings)][-1]


DOUBLE_KMEANS_SETTINGS = {"kernel": "hard", "step_order": "columns_first"}
INVERSE_KERNEL_SETTINGS = {
    "kernel": "inverse",
    "step_order": "columns_first",
    "t_max": 1.0,
}


def blocks(matrix, prototypes, col_clusters) -> list[tuple]:
    sizes = Counter(assign_row_clusters(matrix, prototypes, col_clusters).tolist())
    return [
        (
            row_cluster,
            col_cluster,
            prototype,
            sizes[row_cluster],
            np.flatnonzero(col_clusters == col_cluster).tolist(),
        )
        for (row_cluster, col_cluster), prototype in np.ndenumerate(prototypes)
    ]


def fit_som(
    matrix, grid_positions, points, iterations=10, tolerance=-1.0
) -> tuple[np.ndarray, int]:
    """Fit a batch self-organizing map and return its final points and the number of iterations run."""
    for iteration in range(iterations):
        bmu_positions = grid_positions[argmin_with_tolerance(distances(matrix, points))]
        weights = [
            np.exp(
                -np.abs(bmu_positions - pos).sum(1) / temperature(iteration, iterations)
            )
            for pos in grid_positions
        ]
        prev_points = points
        points = np.array(
            [np.average(matrix, axis=0, weights=weight) for weight in weights]
        )
        if ((points - prev_points) ** 2).sum() / len(matrix) <= tolerance:
            break
    return points, iteration + 1


def fit_kmeans(
    matrix, points, iterations=100, tolerance=0.001
) -> tuple[np.ndarray, int]:
    for iteration in range(iterations):
        labels = argmin_with_tolerance(distances(matrix, points))
        means = [
            matrix[labels == unit].mean(axis=0) if unit in labels else point
            for unit, point in enumerate(points)
        ]
        prev_points, points = points, np.array(means)
        if ((points - prev_points) ** 2).sum(axis=1)[labels].mean() <= tolerance:
            break
    return points, iteration + 1


def within_block_squared_error(matrix: np.ndarray, block_labels: np.ndarray) -> float:
    """Return the sum of squared deviations of the cells from their block means."""
    groups = (matrix[block_labels == block] for block in np.unique(block_labels))
    return sum(cells.var() * cells.size for cells in groups)


def most_frequent(values):
    counts = Counter(value for value in values if value is not None)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def compute_ward_merges(groups: dict, n_clusters: int) -> tuple[list[tuple], dict]:
    """Return the Ward merges as (target id, source id, size, cost), and the member ids of each remaining cluster."""
    groups, members, merges = dict(groups), {key: [key] for key in groups}, []
    while len(groups) > n_clusters:
        means, sizes = {key: rows.mean(axis=0) for key, rows in groups.items()}, {
            k: len(v) for k, v in groups.items()
        }
        costs = {
            (a, b): sizes[a]
            * sizes[b]
            / (sizes[a] + sizes[b])
            * ((means[a] - means[b]) ** 2).sum()
            for a, b in combinations(sorted(groups), 2)
        }
        tie_threshold = min(costs.values()) * (1 + 1e-9)
        a, b = min(pair for pair, cost in costs.items() if cost <= tie_threshold)
        groups[a], members[a] = np.vstack([groups[a], groups.pop(b)]), members[
            a
        ] + members.pop(b)
        merges.append((a, b, len(groups[a]), costs[a, b]))
    return merges, members


def replay_messages(data_dir: str) -> list[dict]:
    """Return the observations after applying every upsert and delete in (sent_at, arrival_id) order."""
    rows = {row["row_id"]: row for row in read_table(data_dir, "observations")}
    for message in sorted(
        read_table(data_dir, "row_arrivals"),
        key=lambda row: (row["sent_at"], row["arrival_id"]),
    ):
        rows[message["row_id"]] = message
    return [row for row in rows.values() if not row.get("withdrawn")]


def best_numbers(overlap_counts: np.ndarray) -> list[int]:
    """Return the lexicographically smallest cluster relabeling that maximizes row overlap, by exhaustive search."""
    n_labels = max(overlap_counts.shape)
    gains = np.pad(
        overlap_counts, ((0, 0), (0, n_labels - overlap_counts.shape[1]))
    ).tolist()

    @cache
    def search(cluster: int, unused_labels: frozenset) -> tuple[int, list[int]]:
        if cluster == len(gains):
            return 0, []
        solutions = {
            label: search(cluster + 1, unused_labels - {label})
            for label in unused_labels
        }
        return min(
            (loss - gains[cluster][label], [label, *rest])
            for label, (loss, rest) in solutions.items()
        )

    return search(0, frozenset(range(n_labels)))[1]
