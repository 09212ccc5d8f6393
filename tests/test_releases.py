"""Tests that model releases keep cluster labels stable and update the live version atomically."""

import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from tartan.errors import InvalidModel, WidthMismatch
from tartan.frames import dataframe_from_rows
from tartan.models import BlockModel
from tartan.plans.releases import ReleaseRegistry, release_model
from tartan.queries.table_jobs import model_release_job
from tartan.sources.feed import FEED_SCHEMA
from tartan.sources.model_store import save_model
from tartan.storage import SnapshotLog
from tartan.training.renumbering import match_cluster_labels
from tests import brute_force as brute
from tests.comparison import assert_rows_equal
from tests.small import FITTED_MODEL, FOUR_ROWS, INITIAL_MODEL, make_matrix_df

# Same clusters as the fitted model, but with swapped row cluster labels and a higher error.
SWAPPED_MODEL = BlockModel([[7, 3], [1, 9]], [0, 1, 0, 1])


@settings(deadline=None, max_examples=500)
@given(
    arrays(
        np.int64,
        array_shapes(min_dims=2, max_dims=2, max_side=7),
        elements=st.sampled_from([0, 1, 2, 10**15]),
    )
)
def test_label_matching_maximizes_overlap_and_breaks_ties_by_lowest_label(overlap):
    assert match_cluster_labels(overlap).tolist() == brute.best_numbers(overlap)


def test_release_job_matches_brute_force_and_publishes_returned_assignments(
    spark, sample_dir, tmp_path
):
    valid_rows, matrix = brute.filter_complete_rows(
        current_rows := brute.replay_messages(sample_dir)
    )
    live = brute.state(sample_dir, "base")
    candidate = brute.cocluster(
        matrix, brute.state(sample_dir, "cold"), **brute.DOUBLE_KMEANS_SETTINGS
    )
    old_labels = brute.assign_row_clusters(matrix, *live)
    new_labels = brute.assign_row_clusters(matrix, *candidate)
    overlap = np.zeros((10, 10), dtype=int)
    np.add.at(overlap, (new_labels, old_labels), 1)
    matched_labels = np.array(brute.best_numbers(overlap))[new_labels]
    row_ids = [row["row_id"] for row in valid_rows]
    errors = ((matrix - candidate[0][:, candidate[1]][new_labels]) ** 2).sum(axis=1)

    result_df = model_release_job(spark, sample_dir, str(tmp_path))
    registry = ReleaseRegistry(spark, str(tmp_path))
    assert_rows_equal(
        result_df,
        [(*row, True) for row in zip(row_ids, old_labels, matched_labels, errors)],
    )
    assert_rows_equal(registry.assignments(), zip(row_ids, matched_labels, errors))
    assert_rows_equal(registry.assignments(1).drop("sq_dist"), zip(row_ids, old_labels))
    [attempt_path] = (tmp_path / "attempts").glob("*.json")
    assert json.loads(attempt_path.read_text()) == {
        "live_error": pytest.approx(brute.squared_error(matrix, *live)),
        "candidate_error": pytest.approx(errors.sum()),
        "n_used": len(valid_rows),
        "n_changed": (matched_labels != old_labels).sum(),
        "n_left_out": len(current_rows) - len(valid_rows),
        "released": True,
        "live_version": 2,
    }


def test_release_is_atomic_requires_lower_error_and_supports_rollback(
    spark, run, tmp_path, monkeypatch
):
    matrix_df = make_matrix_df(spark, [*FOUR_ROWS, None])
    feed_df = dataframe_from_rows(spark, FEED_SCHEMA, [])
    registry = ReleaseRegistry(spark, registry_dir := f"{tmp_path}/releases")
    with pytest.raises(InvalidModel, match="has no version"):
        release_model(matrix_df, feed_df, None, INITIAL_MODEL, registry_dir)
    with pytest.raises(WidthMismatch):
        release_model(
            matrix_df, feed_df, SWAPPED_MODEL, BlockModel([[0]], [0]), registry_dir
        )

    rejected_df, _ = release_model(
        matrix_df, feed_df, SWAPPED_MODEL, BlockModel([[0]], [0] * 4), registry_dir
    )
    assert_rows_equal(
        rejected_df,
        [
            (0, 1, 1, 2.0, False),
            (1, 0, 0, 2.0, False),
            (2, 1, 1, 2.0, False),
            (3, 0, 0, 6.0, False),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SnapshotLog, "add", lambda *_: 1 / 0)
        release_model(matrix_df, feed_df, None, INITIAL_MODEL, registry_dir)
    assert registry.versions() == [1] and registry.load().model == SWAPPED_MODEL

    for name, df in (("rows", matrix_df), ("feed", feed_df)):
        df.write.parquet(f"{tmp_path}/{name}")
    save_model(spark, f"{tmp_path}/start", INITIAL_MODEL)
    command = (
        "release",
        tmp_path / "rows",
        registry_dir,
        f"--feed={tmp_path}/feed",
        f"--start={tmp_path}/start",
    )
    assert [
        (report["released"], report["n_changed"])
        for report in (run(*command), run(*command))
    ] == [(1, 0), (0, 0)]
    assert registry.load().model == FITTED_MODEL and registry.load().numbers == [1, 0]
    assert run(
        "assign-released", tmp_path / "rows", tmp_path, f"--model={registry_dir}"
    ) == {"n_rows": 4, "n_left_out": 1}
    scored_df = spark.read.parquet(f"{tmp_path}/table").select("row_id", "row_cluster")
    assert_rows_equal(scored_df, enumerate([1, 0, 1, 0, None]))

    assert registry.roll_back(1) == 3 and registry.load().model == SWAPPED_MODEL
    assert registry.assignments(2).count() == 4
