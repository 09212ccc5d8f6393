"""Consistency and accuracy tests for queries with randomized or approximate results."""

from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

import numpy as np
import pytest

from tartan.queries import evaluation
from tartan.training import search
from tests import brute_force as brute
from tests.comparison import assert_rows_equal


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def larger_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.01"))


def is_before_cutoff(rows) -> np.ndarray:
    return np.array(
        [(row["measured_at"] or datetime.max) < datetime(2025, 3, 24) for row in rows]
    )


def check_cluster_errors(result_df, matrix) -> tuple[np.ndarray, float]:
    """Assert that cluster sizes and errors match the result's model, and return its prototypes and total error."""
    rows = sorted(result_df.collect())
    prototypes, [col_clusters] = np.array([row.prototypes for row in rows]), {
        tuple(row.col_clusters) for row in rows
    }
    distances = brute.distances(matrix, prototypes[:, col_clusters])
    clusters = brute.argmin_with_tolerance(distances)
    for row in rows:
        assert row.n_rows == (clusters == row.row_cluster).sum()
        assert row.squared_error == pytest.approx(
            distances[clusters == row.row_cluster, row.row_cluster].sum()
        )
    return prototypes, sum(row.squared_error for row in rows)


def test_block_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    (_, matrix), (prototypes, col_clusters) = brute.load_observations(
        data_dir
    ), brute.state(data_dir, "base")
    row_clusters = brute.assign_row_clusters(matrix, prototypes, col_clusters)
    actual = evaluation.approx_block_quantiles(spark, data_dir).collect()
    assert sum(row.n_cells for row in actual) == matrix.size
    for row in actual:
        cells = matrix[row_clusters == row.row_cluster][
            :, col_clusters == row.col_cluster
        ]
        assert row.n_cells == cells.size and row.p05 <= row.p50 <= row.p95
        for probability, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert estimate in cells
            assert (cells < estimate).sum() <= (probability + 0.005) * cells.size + 1
            assert (cells <= estimate).sum() >= (probability - 0.005) * cells.size - 1


def test_silhouette_matches_pairwise_brute_force(spark, data_dir):
    _, matrix = brute.load_observations(data_dir)
    clusters = brute.assign_row_clusters(matrix, *brute.state(data_dir, "base"))
    sizes = Counter(clusters.tolist())
    scores_by_cluster = defaultdict(list)
    for cluster, distances in zip(clusters.tolist(), brute.distances(matrix, matrix)):
        intra_dist = distances[clusters == cluster].sum() / max(sizes[cluster] - 1, 1)
        nearest_dist = min(
            distances[clusters == other_cluster].mean()
            for other_cluster in sizes
            if other_cluster != cluster
        )
        scores_by_cluster[cluster].append(
            (nearest_dist - intra_dist) / max(intra_dist, nearest_dist)
            if sizes[cluster] > 1
            else 0.0
        )
    expected = [
        (cluster, len(scores), np.mean(scores), sum(score < 0 for score in scores))
        for cluster, scores in scores_by_cluster.items()
    ]
    assert_rows_equal(evaluation.cluster_silhouette(spark, data_dir), expected)
