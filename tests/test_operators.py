"""Operator tests covering hand-computed examples, skewed and degenerate input, and physical plans."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tartan import frames
from tartan.errors import TartanError, WidthMismatch
from tartan.frames import dataframe_from_rows
from tartan.models import BlockModel
from tartan.operators import (
    assignment,
    blocks,
    columns,
    evaluation,
    matrix,
    ordering,
    outliers,
    sampling,
)
from tartan.queries import evaluation as evaluation_queries
from tartan.queries.tables import read_observations, load_catalog_model
from tests.comparison import assert_rows_equal
from tests.small import (
    FITTED_MODEL,
    FOUR_ROWS,
    INITIAL_MODEL,
    make_matrix_df,
    get_physical_plan,
)


@pytest.fixture
def four_rows(spark):
    return make_matrix_df(spark, FOUR_ROWS)


def test_column_is_reassigned_to_lowest_cost_cluster(four_rows):
    expected_costs = [
        (0, 0, 2),
        (0, 1, 138),
        (1, 0, 138),
        (1, 1, 2),
        (2, 0, 2),
        (2, 1, 138),
        (3, 0, 126),
        (3, 1, 6),
    ]
    assert_rows_equal(
        columns.compute_column_costs(four_rows, INITIAL_MODEL), expected_costs
    )
    expected_assignments = [(0, 0, 0, 2), (1, 1, 1, 2), (2, 0, 0, 2), (3, 0, 1, 6)]
    assert_rows_equal(
        columns.assign_columns(four_rows, INITIAL_MODEL), expected_assignments
    )


@pytest.mark.parametrize(
    "sign, temperature, expected",
    [
        (-1, 8.0, [5.037723, 5.196672, 5.071834, 5.193770]),
        (-1, 1.0, [4.040167, 6.094304, 5.170069, 5.195460]),
        (1, 1.0, [5.195460, 5.170069, 6.094304, 4.040167]),
        (-1, 1e-9, [1.5, 8.5, 6.5, 4.0]),
        (1, 1e-9, [4.0, 6.5, 8.5, 1.5]),
    ],
)
def test_smoothing(four_rows, sign, temperature, expected):
    smoothed_df = blocks.compute_smoothed_prototypes(
        blocks.compute_block_sums(four_rows, FITTED_MODEL),
        FITTED_MODEL,
        [temperature],
        sign,
    )
    assert [row.prototype for row in sorted(smoothed_df.collect())] == pytest.approx(
        expected, abs=1e-6
    )


def test_reorganized_matrix_has_contiguous_blocks(four_rows):
    reorganized_df = ordering.reorganize_rows(four_rows, FITTED_MODEL)
    assert [row.features for row in reorganized_df.collect()] == [
        [1, 2, 9, 8],
        [2, 1, 8, 9],
        [7, 6, 3, 4],
        [6, 7, 4, 5],
    ]
    assert reorganized_df.schema["features"].metadata == {"column_order": [0, 2, 1, 3]}


def test_reassignment_overwrites_existing_output_columns(four_rows):
    swapped_model = BlockModel(FITTED_MODEL.prototypes[::-1], FITTED_MODEL.col_clusters)
    reassigned_df = assignment.assign_rows(
        assignment.assign_rows(four_rows, FITTED_MODEL), swapped_model
    )
    assert reassigned_df.columns == ["row_id", "features", "row_cluster", "sq_dist"]
    assert [row.row_cluster for row in reassigned_df.collect()] == [1, 0, 1, 0]


@pytest.mark.parametrize("max_partitions, n_partitions", [(100, 3), (2, 2)])
def test_skewed_cluster_is_numbered_across_partitions(
    spark, monkeypatch, max_partitions, n_partitions
):
    monkeypatch.setattr(ordering, "MAX_ORDERED_PARTITIONS", max_partitions)
    df = spark.range(3000).selectExpr(
        "xxhash64(id) AS key", "int(IF(id % 10 = 0, id % 7, 3)) AS cluster"
    )
    ordered = ordering.with_positions(df, "key", cluster="cluster")
    actual = ordered.rows.withColumn("task", F.spark_partition_id()).collect()
    assert [(row.cluster, row.key) for row in actual] == sorted(
        (row.cluster, row.key) for row in df.collect()
    )
    assert [row.row_pos for row in actual] == list(range(ordered.n_rows))
    skewed_rows = [row for row in actual if row.cluster == 3]
    assert [row.cluster_pos for row in skewed_rows] == list(range(len(skewed_rows)))
    assert len({row.task for row in skewed_rows}) == n_partitions


@pytest.mark.parametrize("one_in", [1, 3, 100])
def test_outliers_are_top_fraction_by_distance_for_all_cluster_sizes(spark, one_in):
    sizes = [*range(1, 60), 99, 100, 101, 199, 200, 201, 20_000]
    rng = np.random.default_rng(0)
    offsets = [
        (cluster, float(rng.integers(400)))
        for cluster, size in enumerate(sizes)
        for _ in range(size)
    ]
    df = make_matrix_df(
        spark, [[1000.0 * cluster + offset] for cluster, offset in offsets]
    ).repartition(4)
    expected = []
    for cluster, size in enumerate(sizes):
        start_id = sum(sizes[:cluster])
        outlier_ids = sorted(
            range(start_id, start_id + size), key=lambda row_id: -offsets[row_id][1]
        )[: -(-size // one_in)]
        expected += [
            (row_id, cluster, rank, offsets[row_id][1] ** 2, 0)
            for rank, row_id in enumerate(outlier_ids, 1)
        ]
    model = BlockModel([[1000.0 * cluster] for cluster in range(len(sizes))], [0])
    assert_rows_equal(outliers.find_outlier_rows(df, model, one_in), expected)


def test_quantiles_stay_accurate_when_block_exceeds_sketch_size(spark, monkeypatch):
    monkeypatch.setattr(blocks, "TASKS_PER_MERGE", 2)
    df = spark.range(200_000, numPartitions=5).selectExpr(
        "id AS row_id", "array(double(id), id + 2e5) AS features"
    )
    actual = blocks.estimate_block_quantiles(
        df, BlockModel([[0]], [0, 0]), {"low": 0.05, "mid": 0.5}
    ).first()
    assert actual.n_cells == 400_000
    assert [actual.low / 400_000, actual.mid / 400_000] == pytest.approx(
        [0.05, 0.5], abs=0.005
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, monkeypatch):
    df = spark.range(5000).toDF("row_id")
    sample = sampling.sample_rows(df, 20, seed=1).collect()
    assert sampling.sample_rows(df.repartition(7), 20, seed=1).collect() == sample
    assert sampling.sample_rows(df, 20, seed=-2).collect() != sample
    assert sampling.sample_rows(df.limit(5), 20, seed=1).count() == 5
    monkeypatch.setattr(sampling, "MAX_DRAW_TASKS", 2)
    assert sampling.sample_rows(df, 20, seed=1).collect() == sample
    assert [
        row.row_id for row in sampling.sample_by_lowest_key(df, 20, seed=1).collect()
    ] == [row.row_id for row in sample]


def test_metrics_handle_constant_matrix(spark):
    df = make_matrix_df(spark, [[0.1] * 4] * 7).withColumn("cls", F.lit(1))
    models = {"only": FITTED_MODEL}
    assert evaluation.compare_models(df, models).first().explained is None
    assert_rows_equal(
        evaluation.compute_class_agreement(df, models),
        [("only", 7, 1.0, None, 1.0, None)],
    )
    assert_rows_equal(
        evaluation.compute_cluster_silhouette(df, FITTED_MODEL), [(1, 7, 0.0, 0)]
    )
    assert_rows_equal(
        columns.compute_column_relevance(df, FITTED_MODEL),
        [(column, column % 2, 0, 0, None) for column in range(4)],
    )
    assert outliers.find_outlier_cells(df, FITTED_MODEL, threshold=0.0).collect() == []


def test_cluster_migration_raises_on_model_width_mismatch(four_rows):
    with pytest.raises(WidthMismatch):
        evaluation.compute_cluster_migration(
            four_rows, FITTED_MODEL, BlockModel([[0]], [0])
        )


def test_broadcast_and_collect_enforce_size_limits(spark):
    df = dataframe_from_rows(spark, "id int", [(1,), (2,), (3,)])
    assert frames.broadcast_if_small(df, frames.MAX_BROADCAST_VALUES + 1) is df
    assert len(frames.collect_bounded(df, 3, "ids")) == 3
    with pytest.raises(TartanError, match="more than 2 ids"):
        frames.collect_bounded(df, 2, "ids")


def test_cached_does_not_unpersist_already_persisted_dataframe(spark):
    persisted_df = spark.range(3).persist()
    with frames.cached(persisted_df), frames.cached(spark.range(4)) as temp_df:
        assert temp_df.storageLevel.useMemory
    assert persisted_df.storageLevel.useMemory and not temp_df.storageLevel.useMemory
    persisted_df.unpersist()


def test_filtered_assignment_has_no_shuffle_and_evaluates_udf_once(four_rows):
    plan = get_physical_plan(
        assignment.assign_rows(four_rows, FITTED_MODEL).filter(
            "row_cluster = 1 AND sq_dist > 0"
        )
    )
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_filters_and_projections_are_pushed_down(spark, awkward_dir):
    plan = get_physical_plan(evaluation_queries.cluster_class_table(spark, awkward_dir))
    assert (
        "IsNotNull(cls)" in plan
        and "ReadSchema: struct<features:array<double>,cls:int>" in plan
    )


def test_filter_after_scoring_is_pushed_down(spark, awkward_dir):
    assigned_df = assignment.assign_rows(
        read_observations(spark, awkward_dir),
        load_catalog_model(spark, awkward_dir, "base"),
    )
    assert "EqualTo(source_id,5)" in get_physical_plan(
        assigned_df.filter("source_id = 5")
    )


def test_heatmap_computes_bands_without_join(spark):
    df = make_matrix_df(
        spark, [[1.0, 9.0, 2.0, 8.0 + i / 100] for i in range(70)] + [FOUR_ROWS[1]] * 30
    )
    heatmap_df = ordering.build_reordered_heatmap(df, FITTED_MODEL, 4)
    means = [8.12, 8.37, (20 * 8.595 + 5 * 4) / 25, 4.0]
    assert_rows_equal(
        heatmap_df.filter("col_index = 3"),
        [(band, 3, 3, 25, mean) for band, mean in enumerate(means)],
    )
    assert "Join" not in get_physical_plan(heatmap_df)


def test_exemplars_apply_window_group_limit_before_shuffle(four_rows):
    _, before_shuffle = get_physical_plan(
        outliers.find_cluster_exemplars(four_rows, FITTED_MODEL, 1)
    ).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle
