"""Tests that the per-batch nearest-centre search is exact despite rounding error in the prefilter matrix product."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tartan.functions.batches import (
    DenseRows,
    IncompleteRows,
    SparseRows,
    compute_cluster_totals,
    rank_centres,
    sq_norms,
)
from tartan.training.passes import ClusterTotals
from tests import brute_force as brute


def as_sparse(matrix: np.ndarray) -> SparseRows:
    row_indices, col_indices = np.nonzero(matrix)
    return SparseRows(
        np.count_nonzero(matrix, axis=1), col_indices, matrix[row_indices, col_indices]
    )


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    seed=st.integers(0, 2**32),
    n_centres=st.sampled_from([2, 7, 80]),
    width=st.integers(1, 9),
    offset=st.sampled_from([0.0, 2.0**12, 2.0**40]),
    scale=st.sampled_from([2.0**-400, 2.0**-75, 1.0, 2.0**45, 2.0**300]),
    layout=st.sampled_from([DenseRows, IncompleteRows, as_sparse]),
)
def test_exact_ties_resolve_to_lowest_index_at_any_offset_and_scale(
    seed, n_centres, width, offset, scale, layout
):
    rng = np.random.default_rng(seed)
    matrix, centres = (
        (rng.integers(-2, 3, (count, width)) + offset) * scale
        for count in (30, n_centres)
    )
    if layout is IncompleteRows:
        matrix[:, 1:][rng.random((30, width - 1)) < 0.3] = np.nan
    expected = np.argsort(brute.distances(matrix, centres), axis=1, kind="stable")[
        :, :2
    ]
    assert np.array_equal(
        np.column_stack(rank_centres(layout(matrix), centres, count=2)), expected
    )


def test_distances_within_tolerance_are_treated_as_ties():
    rows = DenseRows(np.zeros((1, 1)))
    centres = np.array([[1 + 1e-8], [1 + 1e-10], [1.0]])
    assert rank_centres(rows, centres)[0].tolist() == [2]
    assert rank_centres(rows, centres, tolerance=1e-9)[0].tolist() == [1]


@pytest.mark.parametrize("n_centres", [3, 70])
def test_ranked_centres_are_distinct_when_distances_overflow(n_centres):
    rows = DenseRows(np.array([[1e300, -1e300], [1e30, 0.0], [2.1, 2.1]]))
    with np.errstate(all="ignore"):
        nearest, second_nearest = rank_centres(
            rows, np.arange(n_centres)[:, None] * np.ones(2), count=2
        )
    assert (nearest.tolist(), second_nearest[0]) == ([0, 0, 2], 1)


@pytest.mark.parametrize("width", [7, 40, 1000])
def test_sq_norms_are_bitwise_identical_regardless_of_batch_position(width):
    row = np.random.default_rng(0).normal(size=width)
    assert (
        len(
            {
                value
                for count in (1, 2, 333)
                for value in sq_norms(np.tile(row, (count, 1)))
            }
        )
        == 1
    )


def test_cluster_totals_across_slices_match_for_all_layouts():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(9000, 30)) * (rng.random((9000, 30)) < 0.6)
    centres = rng.normal(size=(20, 30))
    matrix[::50] = 0
    assignments = brute.argmin_with_tolerance(brute.distances(matrix, centres))
    for rows in (DenseRows(matrix), IncompleteRows(matrix), as_sparse(matrix)):
        totals = ClusterTotals(centres, compute_cluster_totals(rows, centres))
        assert totals.sizes.tolist() == np.bincount(assignments, minlength=20).tolist()
        for cluster, centre in enumerate(centres):
            assert totals.sums[cluster] == pytest.approx(
                matrix[assignments == cluster].sum(axis=0)
            )
            assert totals.errors[cluster] == pytest.approx(
                ((matrix[assignments == cluster] - centre) ** 2).sum(axis=0)
            )


def test_from_arrow_selects_valid_rows_from_sliced_batch():
    batch = pa.array(
        [
            [9, 9],
            [1.0, 2],
            None,
            [3],
            [None, 4],
            [np.nan, None],
            [np.inf, 5],
            [],
            [6, 7],
        ]
    )[1:]
    rows, valid_indices = DenseRows.from_arrow(2, batch)
    assert (rows.cells.tolist(), valid_indices.tolist()) == ([[1, 2], [6, 7]], [0, 7])
    assert IncompleteRows.from_arrow(2, batch)[1].tolist() == [0, 3, 7]
