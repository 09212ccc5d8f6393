"""Tests for training: worked examples, invariants, large-data code paths and failure recovery."""

import subprocess
import sys
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark import TaskContext, cloudpickle
from pyspark.sql import functions as F

from tartan.errors import InvalidModel, InvalidSettings, StateConflict
from tartan.functions.batches import DenseRows
from tartan.models import BlockModel, UnitMap
from tartan.queries.tables import read_observations, load_catalog_model
from tartan.training import passes
from tartan.training.coclustering import (
    BlockFit,
    fit_blocks,
    run_iteration,
    train_together,
)
from tartan.training.consensus import compute_column_consensus, compute_row_consensus
from tartan.training.passes import InMemoryMatrix, cached_matrix, flagged_runs
from tartan.training.per_group import fit_per_group
from tartan.training.resumable import fit_with_checkpoints, load_checkpoints
from tartan.training.search import (
    select_best_fit,
    fit_on_sample,
    fit_random_starts,
    evaluate_shapes,
)
from tartan.training.settings import (
    DOUBLE_KMEANS_SETTINGS,
    INVERSE_KERNEL_SETTINGS,
    KERNELS,
    STEP_ORDERS,
    TOPOLOGICAL_SETTINGS,
    FitSettings,
)
from tests import brute_force as brute
from tests.awkward_tables import make_invalid_variants, make_planted_matrix
from tests.comparison import assert_rows_equal
from tests.small import FITTED_MODEL, FOUR_ROWS, INITIAL_MODEL, make_matrix_df

PLANTED_MATRIX = make_planted_matrix(np.random.default_rng(3), 300, 12)
START_MODEL = BlockModel(PLANTED_MATRIX[:4, :5], np.arange(12) % 5)


def fit_in_memory(matrix, initial_model: BlockModel, settings: FitSettings) -> BlockFit:
    return train_together(
        InMemoryMatrix(DenseRows(np.array(matrix))), [(initial_model, settings)]
    )[0]


def assert_same_model(actual: BlockModel, expected: BlockModel) -> None:
    assert actual.col_clusters.tolist() == expected.col_clusters.tolist()
    assert actual.prototypes == pytest.approx(expected.prototypes, rel=1e-10)


def test_single_iteration_matches_worked_example(spark):
    df = make_matrix_df(spark, [*FOUR_ROWS, *make_invalid_variants(FOUR_ROWS[0])])
    fit = fit_blocks(df, INITIAL_MODEL, replace(DOUBLE_KMEANS_SETTINGS, iterations=1))
    assert fit.model == FITTED_MODEL
    assert (
        fit.history[0].convergence,
        fit.history[0].squared_error,
        fit.n_left_out,
    ) == (0.4375, 5.0, 10)


def test_temperature_schedules():
    assert TOPOLOGICAL_SETTINGS.temperatures()[::9] == pytest.approx(
        [8.0, 1.119766], abs=1e-6
    )
    assert INVERSE_KERNEL_SETTINGS.temperatures()[::9] == pytest.approx(
        [1.0, 0.909533], abs=1e-6
    )
    assert min(FitSettings(t_max=1e300, t_min=1e-300).temperatures()) > 0


@hypothesis_settings(max_examples=80, deadline=None, derandomize=True)
@given(
    seed=st.integers(0, 2**32),
    shape=st.tuples(st.integers(1, 6), st.integers(1, 9)),
    kernel=st.sampled_from(
        [
            *KERNELS,
            lambda distance, iteration, iterations: max(0, 3 - iteration - distance)
            ** 2,
        ]
    ),
    step_order=st.sampled_from(STEP_ORDERS),
)
def test_training_from_aggregates_matches_brute_force(seed, shape, kernel, step_order):
    rng = np.random.default_rng(seed)
    matrix = make_planted_matrix(rng, 25, 6)
    initial_state = (rng.normal(0, 4, shape), rng.integers(shape[1], size=6))
    options = {
        "kernel": kernel,
        "step_order": step_order,
        "iterations": 3,
        "t_max": 2.0,
        "t_min": 0.3,
    }
    fit = fit_in_memory(matrix, BlockModel(*initial_state), FitSettings(**options))
    assert_same_model(
        fit.model, BlockModel(*brute.cocluster(matrix, initial_state, **options))
    )
    if kernel == "hard":
        assert (np.diff([entry.squared_error for entry in fit.history]) <= 1e-9).all()


def test_long_chain_prototypes_stay_within_data_range():
    chain_model = BlockModel(np.linspace(0, 10, 1600).reshape(2, 800), [0, 799, 400, 5])
    for settings in (INVERSE_KERNEL_SETTINGS, FitSettings(t_max=0.01, t_min=0.001)):
        prototypes = fit_in_memory(FOUR_ROWS, chain_model, settings).model.prototypes
        assert 1 <= prototypes.min() and prototypes.max() <= 9


def test_constant_matrix_is_assigned_to_first_block():
    fit = fit_in_memory(np.ones((5, 4)), INITIAL_MODEL, DOUBLE_KMEANS_SETTINGS)
    assert (fit.totals.sizes.tolist(), fit.model.col_clusters.tolist()) == (
        [5, 0],
        [0, 0, 0, 0],
    )


def test_runs_share_data_passes_and_converged_runs_skip_them():
    runs_per_pass = []

    class SpyMatrix(InMemoryMatrix):
        def totals(self, centres):
            runs_per_pass.append(sorted(centres))
            return super().totals(centres)

    runs = [
        (FITTED_MODEL, DOUBLE_KMEANS_SETTINGS),
        (INITIAL_MODEL, replace(TOPOLOGICAL_SETTINGS, iterations=2)),
    ]
    train_together(SpyMatrix(DenseRows(np.array(FOUR_ROWS))), runs)
    assert runs_per_pass == [[0, 1], [1], [1]]


@pytest.mark.parametrize(
    "max_unmerged", [0, 10**6], ids=["merged by a shuffle", "fetched from tasks"]
)
def test_distributed_training_matches_in_memory_training(
    spark, monkeypatch, max_unmerged
):
    monkeypatch.setattr(passes, "MIN_TASK_VALUES", 10)
    monkeypatch.setattr(passes, "MAX_UNMERGED_VALUES", max_unmerged)
    runs = [
        (START_MODEL, replace(settings, iterations=3))
        for settings in (TOPOLOGICAL_SETTINGS, DOUBLE_KMEANS_SETTINGS)
    ]
    with cached_matrix(
        make_matrix_df(spark, PLANTED_MATRIX).repartition(7), 12
    ) as matrix:
        for fit, run in zip(train_together(matrix, runs), runs):
            assert_same_model(fit.model, fit_in_memory(PLANTED_MATRIX, *run).model)


def test_training_recovers_from_task_failures_and_cache_loss(spark, monkeypatch):
    def fail_first_attempt(batches):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this task is made to fail once")
        yield from batches

    monkeypatch.setattr(passes, "MIN_TASK_VALUES", 10)
    df = make_matrix_df(spark, PLANTED_MATRIX)
    fit = BlockFit(START_MODEL, replace(TOPOLOGICAL_SETTINGS, iterations=2))
    with cached_matrix(df.mapInArrow(fail_first_attempt, df.schema), 12) as matrix:
        run_iteration(matrix, {0: fit})
        spark.catalog.clearCache()
        run_iteration(matrix, {0: fit})
    assert_same_model(
        fit.model, fit_in_memory(PLANTED_MATRIX, START_MODEL, fit.settings).model
    )


def test_pickled_task_runs_without_package_installed():
    task = partial(
        train_together,
        InMemoryMatrix(DenseRows(np.array(FOUR_ROWS))),
        [(INITIAL_MODEL, DOUBLE_KMEANS_SETTINGS)],
    )
    script = "import pickle, sys; sys.modules['tartan'] = None; print(pickle.load(sys.stdin.buffer)()[0].model)"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task),
        capture_output=True,
    )
    assert result.stdout.decode().strip() == repr(FITTED_MODEL), result.stderr


def test_training_releases_cache_and_restores_session_config(spark):
    state_before = spark.conf.getAll, spark.sparkContext._jsc.getPersistentRDDs().size()
    fit_blocks(
        make_matrix_df(spark, PLANTED_MATRIX),
        START_MODEL,
        replace(TOPOLOGICAL_SETTINGS, iterations=1),
    )
    assert (
        spark.conf.getAll,
        spark.sparkContext._jsc.getPersistentRDDs().size(),
    ) == state_before


def test_each_run_aggregates_only_its_flagged_rows(spark):
    df = make_matrix_df(spark, [None, *FOUR_ROWS]).withColumn("tag", F.col("row_id"))
    with cached_matrix(df, 4, audience=flagged_runs) as matrix:
        totals = matrix.totals(dict.fromkeys(range(4), FITTED_MODEL.centres))
    assert [totals[run].sizes.tolist() for run in range(4)] == [
        [2, 0],
        [1, 1],
        [0, 1],
        [0, 0],
    ]


@pytest.mark.parametrize("groups_per_wave", [2, 100])
def test_large_group_training_matches_single_task_training(
    spark, awkward_dir, groups_per_wave
):
    invalid_group_df = spark.range(40).selectExpr(
        "-1L AS source_id", "array(1D) AS features"
    )
    df = (
        read_observations(spark, awkward_dir)
        .select("source_id", "features")
        .union(invalid_group_df)
    )
    initial_model = load_catalog_model(spark, awkward_dir, "rival")
    settings = replace(DOUBLE_KMEANS_SETTINGS, iterations=2)
    limits = {
        "max_task_cells": 30 * 40,
        "max_wave_values": groups_per_wave * initial_model.centres.size,
    }
    expected = fit_per_group(df, "source_id", initial_model, settings).collect()
    assert_rows_equal(
        fit_per_group(df, "source_id", initial_model, settings, **limits), expected
    )


def test_random_starts_recover_planted_blocks(spark):
    fit = select_best_fit(
        fit_random_starts(make_matrix_df(spark, PLANTED_MATRIX), 12, [(3, 4)] * 24)
    )
    row_clusters = brute.assign_row_clusters(
        PLANTED_MATRIX, fit.model.prototypes, fit.model.col_clusters
    )
    for clusters, n_groups in ((row_clusters, 3), (fit.model.col_clusters, 4)):
        assert (
            len(set(clusters)) == n_groups
            and (clusters.reshape(-1, n_groups) == clusters[:n_groups]).all()
        )


def test_holdout_rows_do_not_leak_into_training(spark):
    train_df = make_matrix_df(spark, PLANTED_MATRIX[:50])
    settings = replace(DOUBLE_KMEANS_SETTINGS, iterations=2)
    [baseline], [shifted] = (
        evaluate_shapes(
            train_df,
            make_matrix_df(spark, PLANTED_MATRIX + shift),
            12,
            [(3, 3)],
            settings,
        )
        for shift in (0, 99)
    )
    assert (
        baseline.fit.model == shifted.fit.model
        and baseline.holdout_mse < shifted.holdout_mse
    )


def test_sample_size_respects_fraction_and_min_rows(spark):
    df = make_matrix_df(spark, PLANTED_MATRIX)
    settings = replace(DOUBLE_KMEANS_SETTINGS, iterations=1)
    assert (
        120
        < fit_on_sample(df, START_MODEL, settings, share=0.5, min_rows=10).totals.n_rows
        < 180
    )
    assert (
        fit_on_sample(df, START_MODEL, settings, share=0.01, min_rows=77).totals.n_rows
        == 77
    )


def test_consensus_ignores_label_permutations_and_lowers_confidence_on_disagreement(
    spark,
):
    centres = ([[0], [10]], [[10], [0]], [[0], [10]], [[-2], [10]])
    df = make_matrix_df(spark, [[0.0], [1.0], [2.0], [4.5], [9.0], [10.0]])
    row_consensus = sorted(
        compute_row_consensus(
            df, [BlockModel(prototypes, [0]) for prototypes in centres]
        ).collect()
    )
    assert [row.cluster for row in row_consensus] == [0, 0, 0, 0, 1, 1]
    assert [row.confidence for row in row_consensus] == pytest.approx(
        [15 / 16, 15 / 16, 15 / 16, 13 / 16, 1, 1]
    )

    col_assignments = (
        [0, 0, 0, 0, 1, 1],
        [1, 1, 1, 1, 0, 0],
        [0, 0, 0, 0, 1, 1],
        [0, 0, 0, 1, 1, 1],
    )
    assert_rows_equal(
        compute_column_consensus(
            spark,
            [BlockModel([[0, 0]], col_clusters) for col_clusters in col_assignments],
        ),
        row_consensus,
    )


def test_resume_skips_completed_iterations_and_truncated_checkpoints(spark, tmp_path):
    df = make_matrix_df(spark, PLANTED_MATRIX)
    folder = str(tmp_path)
    settings = replace(TOPOLOGICAL_SETTINGS, iterations=4)
    assert (
        len(
            fit_with_checkpoints(
                df, folder, settings, START_MODEL, stop_after=2
            ).history
        )
        == 2
    )
    # Simulate the truncated checkpoint that a store without atomic renames could leave behind.
    Path(folder, "iteration-2").mkdir()
    Path(folder, "iteration-2", "model.json").write_text(
        '{"kind": "BlockModel", "model": {"proto'
    )

    with pytest.raises(StateConflict, match="settings"):
        fit_with_checkpoints(df, folder, replace(settings, t_min=0.5))
    with pytest.raises(StateConflict, match="another model"):
        fit_with_checkpoints(
            df,
            folder,
            settings,
            BlockModel(START_MODEL.prototypes + 1, START_MODEL.col_clusters),
        )
    resumed = fit_with_checkpoints(df, folder, settings)
    uninterrupted = fit_in_memory(PLANTED_MATRIX, START_MODEL, settings)
    assert_same_model(resumed.model, uninterrupted.model)
    errors, expected_errors = (
        [entry.squared_error for entry in fit.history]
        for fit in (resumed, uninterrupted)
    )
    assert errors == pytest.approx(expected_errors)
    assert fit_with_checkpoints(df, folder, settings).model == resumed.model
    assert [checkpoint.attempt for checkpoint in load_checkpoints(spark, folder)] == [
        1,
        1,
        2,
        2,
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"kernel": "Hard"},
        {"step_order": ""},
        {"iterations": -1},
        {"t_min": 0},
        {"t_max": np.nan},
        {"tolerance": -1},
    ],
)
def test_rejects_invalid_settings(options):
    with pytest.raises(InvalidSettings, match=next(iter(options))):
        FitSettings(**options)


def test_rejects_negative_kernel_weights():
    with pytest.raises(InvalidSettings):
        fit_in_memory(
            FOUR_ROWS,
            INITIAL_MODEL,
            FitSettings(kernel=lambda distance, iteration, iterations: 1 - distance),
        )


@pytest.mark.parametrize(
    "build",
    [
        lambda: BlockModel([[1, 2], [3]], [0]),
        lambda: BlockModel([[np.inf]], [0]),
        lambda: BlockModel([[1]], [1]),
        lambda: BlockModel([[1]], [None]),
        lambda: BlockModel([[1]], []),
        lambda: BlockModel(np.zeros((9000, 1)), [0] * 1000),
        lambda: UnitMap([1, 1], [0, 0], [0, 1], [[0], [1]]),
        lambda: UnitMap([1, 2], [0, 0], [0, 0], [[0], [1]]),
    ],
)
def test_rejects_malformed_and_oversized_models(build):
    with pytest.raises(InvalidModel):
        build()
