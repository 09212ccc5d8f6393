"""Tests for the estimators' integration with `pyspark.ml`."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from tartan.errors import TooFewRows
from tartan.frames import dataframe_from_rows
from tartan.ml import (
    CoClusteringModel,
    DoubleKMeans,
    FarWeightedCoClustering,
    SelfOrganizingMap,
    TopologicalCoClustering,
)
from tartan.queries.tables import WIDTH, read_observations
from tests.small import FITTED_MODEL, FOUR_ROWS, INITIAL_MODEL, make_matrix_df


def test_transform_returns_null_predictions_for_invalid_rows(spark):
    df = make_matrix_df(spark, [*FOUR_ROWS, None, [7.0, None, 6.0, 4.0]])
    model = DoubleKMeans(initialModel=INITIAL_MODEL, distanceCol="error").fit(df)
    assert model.state == FITTED_MODEL and model.summary["n_left_out"] == 2
    actual = [(row.prediction, row.error) for row in model.transform(df).collect()]
    assert actual == [
        (0, 1.0),
        (1, 1.5),
        (0, 1.0),
        (1, 1.5),
        (None, None),
        (None, None),
    ]
    assert model.transform(df, {model.skipMissing: True}).collect()[-1].prediction == 1
    assert [row.row_id for row in model.reorganize(df).collect()] == [0, 2, 1, 3]
    assert (model.blocks().count(), model.columnClusters().count()) == (4, 4)


def test_pipeline_predictions_match_after_save_and_load(spark, tmp_path):
    df = dataframe_from_rows(spark, "a double, b double, c double, d double", FOUR_ROWS)
    common_params = {"featuresCol": "vector", "maxIter": 2, "tMax": 0.5, "tMin": 0.1}
    stages = [
        VectorAssembler(inputCols=df.columns, outputCol="vector"),
        TopologicalCoClustering(numRowClusters=4, numColClusters=3, **common_params),
        SelfOrganizingMap(
            gridRows=2, gridCols=2, predictionCol="unit", **common_params
        ),
    ]
    Pipeline(stages=stages).save(f"{tmp_path}/stages")
    fitted = Pipeline.load(f"{tmp_path}/stages").fit(df)
    fitted.save(f"{tmp_path}/fitted")
    loaded = PipelineModel.load(f"{tmp_path}/fitted")
    assert loaded.transform(df).collect() == fitted.transform(df).collect()
    assert sorted(row.unit for row in loaded.transform(df).collect()) == [0, 1, 2, 3]
    assert (
        loaded.stages[1].state.prototypes.shape == (4, 3)
        and loaded.stages[2].units().count() == 4
    )


def test_model_trained_with_custom_kernel_can_be_saved(spark, tmp_path):
    estimator = DoubleKMeans(
        initialModel=INITIAL_MODEL,
        kernel=lambda distance, iteration, iterations: distance == 0,
    )
    estimator.fit(make_matrix_df(spark, FOUR_ROWS), {estimator.maxIter: 1}).save(
        f"{tmp_path}/model"
    )
    loaded = CoClusteringModel.load(f"{tmp_path}/model")
    assert loaded.state == FITTED_MODEL and loaded.getMaxIter() == 1


def test_fit_raises_when_all_features_are_null(spark):
    with pytest.raises(TooFewRows):
        SelfOrganizingMap().fit(make_matrix_df(spark, [None]))


def test_duplicate_rows_without_ids_get_unique_ids_and_balanced_partitions(spark):
    df = make_matrix_df(spark, [[1.9, 9.0, 2.0, 8.0]] * 900).drop("row_id")
    reorganized_df = CoClusteringModel(FITTED_MODEL).reorganize(df, truncate=True)
    actual = reorganized_df.withColumn("task", F.spark_partition_id()).collect()
    assert len({row.row_id for row in actual}) == 900 and {
        tuple(row.features) for row in actual
    } == {(1, 2, 9, 8)}
    assert np.bincount([row.task for row in actual]).max() < 450


def test_for_map_creates_one_column_cluster_per_unit(spark):
    model = FarWeightedCoClustering.forMap(2, 3, maxIter=1).fit(
        make_matrix_df(spark, FOUR_ROWS)
    )
    assert (
        model.state.prototypes.shape == (2, 6)
        and model.summary["settings"]["kernel"] == "inverse"
    )


def test_fit_handles_very_wide_rows_with_many_column_clusters(spark):
    df = spark.range(12).selectExpr(
        "id AS row_id", "transform(sequence(1, 100000), c -> sin(c * id)) AS features"
    )
    state = FarWeightedCoClustering(maxIter=1, width=100_000).fit(df).state
    assert state.prototypes.shape == (10, 100) and state.width == 100_000
