"""Tests that standardized training is invariant to feature units and that the saved model scores unscaled rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tartan.errors import InvalidSettings, TooFewRows
from tartan.frames import dataframe_from_rows
from tartan.models import ScaledModel
from tartan.operators.scaling import compute_column_moments
from tartan.plans.standardized import cocluster_standardized, score_unscaled
from tartan.queries.loading import ASSEMBLED_FEATURES_SQL, VARIABLES
from tartan.queries.table_jobs import standardized_cocluster_job
from tartan.queries.tables import read_table
from tartan.sources.model_store import load_with_details
from tests import brute_force as brute
from tests.comparison import assert_rows_equal, run_sql
from tests.small import make_matrix_df

SCHEMA = "row_id bigint, grams int, metres string, constant double"


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("scaled"))
    return standardized_cocluster_job(spark, sample_dir, model_dir), *load_with_details(
        spark, model_dir, ScaledModel
    )


def test_output_matches_saved_model_and_error_is_within_bound(sample_dir, trained):
    (result_df, model, details), assembled_rows = (
        trained,
        run_sql(ASSEMBLED_FEATURES_SQL, sample_dir).to_pylist(),
    )
    valid_rows, matrix = brute.filter_complete_rows(assembled_rows, 8)
    means = matrix.mean(axis=0)
    stddevs = matrix.std(axis=0)
    blocks = model.blocks
    scaled = (matrix - means) / stddevs
    row_clusters = brute.assign_row_clusters(
        scaled, blocks.prototypes, blocks.col_clusters
    )
    col_clusters = blocks.col_clusters.tolist()
    fitted = (means + stddevs * blocks.prototypes[:, col_clusters]).tolist()
    assert_rows_equal(
        result_df,
        [
            (
                row["row_id"],
                features.tolist(),
                col_clusters,
                cluster,
                blocks.prototypes[cluster].tolist(),
                fitted[cluster],
            )
            for row, features, cluster in zip(valid_rows, scaled, row_clusters)
        ],
    )
    assert brute.squared_error(scaled, blocks.prototypes, col_clusters) <= 4 * len(
        valid_rows
    )
    assert blocks.prototypes.shape == (10, 4) and model.variables == VARIABLES
    assert (details["iterations"], details["n_left_out"]) == (
        10,
        len(assembled_rows) - len(valid_rows),
    )


def test_clusters_are_invariant_to_shift_scale_and_partitioning(
    spark, sample_dir, trained, tmp_path
):
    transforms = {
        "x1": F.col("x1") * 1e160,
        "x2": F.col("x2") * 1e-3 + 1000,
        "x5": F.col("x5") - F.lit(10**12),
    }
    df = (
        read_table(spark, sample_dir, "typed_rows")
        .withColumns(transforms)
        .repartition(5)
    )
    model, _ = cocluster_standardized(df, VARIABLES, str(tmp_path))
    assert model.blocks.col_clusters.tolist() == trained[1].blocks.col_clusters.tolist()
    clusters_df = (
        score_unscaled(df, str(tmp_path)).select("row_id", "row_cluster").dropna()
    )
    assert_rows_equal(clusters_df, trained[0].select("row_id", "row_cluster").collect())


def test_moments_are_numerically_stable_at_large_offsets_and_exact_for_constants(spark):
    means, stddevs = compute_column_moments(
        make_matrix_df(spark, [[2.0**52 + n % 3, 0.1] for n in range(999)]), 2
    )
    assert means.tolist() == [2.0**52 + 1, 0.1] and stddevs.tolist() == [
        pytest.approx(np.sqrt(2 / 3)),
        0.0,
    ]


def test_new_rows_are_scaled_with_training_statistics(spark, run, tmp_path):
    training_rows = [(0, 1000, "1", 0.1), (1, 3000, " 3 ", 0.1), (2, None, "2", 0.1)]
    dataframe_from_rows(spark, SCHEMA, training_rows).write.parquet(f"{tmp_path}/known")
    # The last row is intentionally malformed.
    dataframe_from_rows(
        spark, SCHEMA, [(7, 6000, "4", 9.0), (8, 1, "junk", 0.1)]
    ).write.parquet(f"{tmp_path}/new")
    options = "--variables=grams,metres,constant", "--clusters", 2, 3
    assert (
        run("train-scaled", tmp_path / "known", tmp_path / "model", *options)[
            "n_left_out"
        ]
        == 1
    )
    report = run(
        "assign-scaled", tmp_path / "new", tmp_path, f"--model={tmp_path}/model"
    )
    assert report == {"n_rows": 1, "n_left_out": 1}
    scored_df = spark.read.parquet(f"{tmp_path}/table").select(
        "row_id", "scaled", "fitted", "first_bad"
    )
    assert_rows_equal(
        scored_df,
        [(7, [4.0, 2.0, 0.0], [3000.0, 3.0, 0.1], None), (8, None, None, "metres")],
    )


def test_too_few_rows_and_unknown_columns_raise_descriptive_errors(spark, tmp_path):
    df = dataframe_from_rows(spark, SCHEMA, [(0, 1, "1", 0.1), (1, None, "1", 0.1)])
    with pytest.raises(TooFewRows, match=r"there are 1 \(1 more"):
        cocluster_standardized(df, ["grams"], str(tmp_path), 2, 1)
    with pytest.raises(InvalidSettings, match="no column litres"):
        cocluster_standardized(df, ["grams", "litres"], str(tmp_path))
