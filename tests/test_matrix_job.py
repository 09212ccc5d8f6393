"""Tests for the job that trains on a stored matrix and writes it out reordered."""

import json
from dataclasses import replace

import numpy as np
import pytest

from tartan.errors import TooFewRows
from tartan.operators.matrix import infer_matrix_width
from tartan.plans.matrix_jobs import cocluster_matrix
from tartan.plans.scoring import read_reorganized
from tartan.queries.table_jobs import stored_matrix_job
from tartan.queries.tables import read_observations
from tartan.sources.model_store import load_model
from tartan.training.settings import INVERSE_KERNEL_SETTINGS, TOPOLOGICAL_SETTINGS
from tests import brute_force as brute
from tests.comparison import assert_rows_equal
from tests.small import FOUR_ROWS, make_matrix_df


def test_job_reorders_wide_matrix_and_halves_baseline_error(
    spark, sample_dir, tmp_path
):
    data_dir = sample_dir.replace("sf0.001", "sf0.01")
    output_dir = tmp_path / "out"
    result_df = stored_matrix_job(spark, data_dir, str(output_dir))
    model = load_model(spark, f"{output_dir}/model")
    valid_rows, matrix = brute.filter_complete_rows(
        all_rows := brute.read_table(data_dir, "wide_rows"), 1000
    )
    prototypes = model.prototypes
    col_clusters = model.col_clusters.tolist()
    column_order = sorted(
        range(1000), key=lambda column: (col_clusters[column], column)
    )
    truncated = (
        np.clip(np.trunc(matrix[:, column_order]), -(2**31), 2**31 - 1)
        .astype(int)
        .tolist()
    )
    sorted_rows = sorted(
        zip(
            brute.assign_row_clusters(matrix, prototypes, col_clusters),
            (row["row_id"] for row in valid_rows),
            truncated,
        )
    )
    expected = [
        (row_id, k, prototypes[k].tolist(), col_clusters, row_pos, row)
        for row_pos, (k, row_id, row) in enumerate(sorted_rows)
    ]
    assert_rows_equal(result_df, expected)
    assert prototypes.shape == (10, 100)
    assert (
        brute.squared_error(matrix, prototypes, col_clusters)
        <= 0.5 * matrix.var() * matrix.size
    )
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/columns").select("col_pos", "col_index"),
        enumerate(column_order),
    )
    report = json.loads((output_dir / "report.json").read_text())
    assert (report["width"], report["n_left_out"]) == (
        1000,
        len(all_rows) - len(valid_rows),
    )


def test_rerun_overwrites_output_only_on_success(spark, run, tmp_path, monkeypatch):
    df = make_matrix_df(spark, [*FOUR_ROWS, [1.5, 2.5], [3.5, -4.5]])
    output_dir = f"{tmp_path}/out"
    df.write.parquet(f"{tmp_path}/in")
    _, fit = cocluster_matrix(
        df, output_dir, (2, 1), replace(TOPOLOGICAL_SETTINGS, iterations=1)
    )
    with pytest.raises(TooFewRows, match="10 clusters"):
        cocluster_matrix(df, output_dir)
    options = "--width=2", "--map-size", 1, 1, "--iterations=1", "--truncate"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("tartan.plans.matrix_jobs.write_json", lambda *_: 1 / 0)
        run("cocluster-matrix", tmp_path / "in", output_dir, *options)
    assert (
        read_reorganized(spark, output_dir).count() == 4
        and load_model(spark, f"{output_dir}/model") == fit.model
    )

    assert (
        run("cocluster-matrix", tmp_path / "in", output_dir, *options)["n_left_out"]
        == 4
    )
    assert_rows_equal(
        read_reorganized(spark, output_dir).select("row_pos", "features"),
        [(0, [1, 2]), (1, [3, -4])],
    )


def test_width_inference_breaks_ties_by_smaller_width(spark):
    assert (
        infer_matrix_width(make_matrix_df(spark, [[1.0] * 3, [1.0] * 2, None, None]))
        == 2
    )
    with pytest.raises(TooFewRows):
        infer_matrix_width(make_matrix_df(spark, [None]))
