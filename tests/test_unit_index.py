"""Tests that the unit index achieves high nearest-unit recall using short candidate lists."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tartan.errors import InvalidModel, InvalidSettings, TooFewRows, WidthMismatch
from tartan.functions.batches import DenseRows
from tartan.models import UnitIndex, UnitMap
from tartan.operators.assignment import assign_units_by_index
from tartan.operators.index_recall import compute_index_recall
from tartan.plans import indexed_maps
from tartan.sources.model_store import load_with_details, save_model
from tartan.training.indexing import fit_unit_index, build_index_from_sample
from tests import brute_force as brute
from tests.comparison import assert_rows_equal
from tests.small import SQUARE_MAP, make_matrix_df

FIRST_UNIT_INDEX = UnitIndex(SQUARE_MAP, [[0.0, 0.0]], [100.0], [[0]])


@pytest.fixture(scope="module")
def clustered() -> tuple[np.ndarray, UnitIndex]:
    """Return held-out rows and an index built from the same clustered distribution."""
    rng = np.random.default_rng(0)
    points = rng.normal(scale=2, size=(25, 16))[
        rng.integers(25, size=8000)
    ] + rng.normal(size=(8000, 16))
    return points[6000:], build_index_from_sample(
        points[2000:6000], UnitMap.on_grid(points[:1600], 40), 0.99, seed=1
    )


def test_achieves_high_recall_on_held_out_rows_with_few_candidates(clustered):
    rows, index = clustered
    nearest_units = brute.distances(rows, index.unit_map.points).argmin(axis=1)
    assert (index.search(DenseRows(rows)) == nearest_units).mean() >= 0.98
    assert np.median(list(map(len, index.candidates))) < 0.1 * index.unit_map.n_units


def test_out_of_distribution_rows_fall_back_to_exhaustive_search(clustered):
    rows = np.random.default_rng(1).normal(scale=9, size=(300, 16))
    index = clustered[1]
    assert (
        index.search(DenseRows(rows))
        == brute.distances(rows, index.unit_map.points).argmin(axis=1)
    ).all()


def test_assignments_are_consistent_across_batch_sizes_and_after_reload(
    spark, clustered, tmp_path
):
    rows, index = clustered
    save_model(spark, str(tmp_path), index)
    loaded_index, _ = load_with_details(spark, str(tmp_path), UnitIndex)
    single_row_units = [int(index.search(DenseRows(row[None]))[0]) for row in rows]
    assigned_df = assign_units_by_index(
        make_matrix_df(spark, rows.tolist()), loaded_index
    )
    assert_rows_equal(
        assigned_df.select("row_id", "unit_id"), enumerate(single_row_units)
    )


@pytest.mark.parametrize("n_copies", [0, 3, 500])
def test_fits_valid_index_from_empty_tiny_or_constant_sample(spark, n_copies):
    index = fit_unit_index(
        make_matrix_df(spark, [[2.0, 2.0]] * n_copies + [None]), SQUARE_MAP
    )
    assigned_df = assign_units_by_index(
        make_matrix_df(spark, [[2.0, 2.0], [0.0, 1.0], None]), index
    )
    assert_rows_equal(
        assigned_df.select("row_id", "unit_id", "sq_dist"), [(0, 3, 0.0), (1, 0, 1.0)]
    )


def test_recall_counts_exact_and_near_matches_by_group(spark):
    df = make_matrix_df(
        spark, [[0.0, 0.0], [1.0, 1.0], [0.0, 0.0], [1.0, 1.1], None, [2.0, 2.0]]
    )
    recall_df = compute_index_recall(df, FIRST_UNIT_INDEX, features=F.col("row_id") % 2)
    assert_rows_equal(
        recall_df,
        [(0, 2, 2, 2, 1.0, None), (1, 3, 1, 2, 1 / 3, (0.4 + 8) / (2 + 1.81))],
    )


def test_place_command_with_saved_index_matches_audited_recall(
    spark, run, clustered, tmp_path
):
    rows = clustered[0]
    unit_map = clustered[1].unit_map
    make_matrix_df(spark, [*rows.tolist(), None]).write.parquet(f"{tmp_path}/in")
    save_model(spark, f"{tmp_path}/map", unit_map)
    audit = run(
        "index-map",
        tmp_path / "in",
        tmp_path / "index",
        f"--model={tmp_path}/map",
        "--recall=0.95",
    )
    assert (audit["n_rows"], audit["n_left_out"]) == (len(rows), 1) and audit[
        "recall"
    ] >= 0.95
    nearest_units = brute.distances(rows, unit_map.points).argmin(axis=1)
    for model_name, n_nearest in (("map", len(rows)), ("index", audit["n_nearest"])):
        counts = run(
            "place",
            tmp_path / "in",
            tmp_path / "out",
            f"--model={tmp_path}/{model_name}",
        )
        assignments = spark.read.parquet(f"{tmp_path}/out/table").collect()
        assert counts == {"n_used": len(rows), "n_left_out": 1}
        assert (
            sum(row.unit_id == nearest_units[row.row_id] for row in assignments)
            == n_nearest
        )


def test_low_recall_index_is_refitted_and_never_overwrites_valid_index(
    spark, tmp_path, monkeypatch
):
    df = make_matrix_df(spark, [[0.0, 0.0], [2.0, 2.0]])
    index_dir = str(tmp_path)
    fit_results = iter([FIRST_UNIT_INDEX, fit_unit_index(df, SQUARE_MAP)])
    monkeypatch.setattr(
        indexed_maps, "fit_unit_index", lambda *_: next(fit_results, FIRST_UNIT_INDEX)
    )
    audit = indexed_maps.index_map(df, SQUARE_MAP, index_dir)
    with pytest.raises(InvalidModel, match="only 0.5"):
        indexed_maps.index_map(df, SQUARE_MAP, index_dir)
    assert (
        audit["recall"] == 1
        and load_with_details(spark, index_dir, UnitIndex)[1] == audit
    )


@pytest.mark.parametrize(
    ("options", "error"),
    [
        ({"width": 3}, WidthMismatch),
        ({"width": 2}, TooFewRows),
        ({"width": 2, "recall": 1.5}, InvalidSettings),
    ],
)
def test_index_map_rejects_invalid_input(spark, tmp_path, options, error):
    with pytest.raises(error):
        indexed_maps.index_map(
            make_matrix_df(spark, [None]), SQUARE_MAP, str(tmp_path), **options
        )
