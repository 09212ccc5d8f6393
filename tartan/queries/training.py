"""Queries that train block models, using catalog models for initialisation."""

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tartan.frames import dataframe_from_rows
from tartan.functions.batches import IncompleteRows, SparseRows
from tartan.plans.fit_requests import run_requests
from tartan.plans.scoring import store_message_scores, store_sparse_rows
from tartan.queries.tables import (
    WIDE_WIDTH,
    WIDTH,
    read_observations,
    read_table,
    load_catalog_model,
    read_usage_log,
)
from tartan.sources.model_store import save_model
from tartan.storage import resolve_output_folder, write_table
from tartan.training.coclustering import fit_blocks, train_together
from tartan.training.history import history_to_dataframe
from tartan.training.passes import cached_matrix
from tartan.training.per_group import fit_per_group
from tartan.training.resumable import fit_with_checkpoints, load_checkpoints
from tartan.training.settings import (
    DOUBLE_KMEANS_SETTINGS,
    INVERSE_KERNEL_SETTINGS,
    TOPOLOGICAL_SETTINGS,
    FitSettings,
)


def fit_topological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit blocks from 'cold' with a shrinking neighbourhood: ten iterations of assign rows, update, assign columns, update."""
    return fit_blocks(
        read_observations(spark, data_dir),
        load_catalog_model(spark, data_dir, "cold"),
        TOPOLOGICAL_SETTINGS,
    ).blocks(spark)


def fit_inverse_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit blocks from 'cold' with ten columns-first iterations, weighting distant blocks most heavily."""
    return fit_blocks(
        read_observations(spark, data_dir),
        load_catalog_model(spark, data_dir, "cold"),
        INVERSE_KERNEL_SETTINGS,
    ).blocks(spark)


def fit_double_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit blocks from 'cold' with ten iterations of double k-means."""
    return fit_blocks(
        read_observations(spark, data_dir),
        load_catalog_model(spark, data_dir, "cold"),
        DOUBLE_KMEANS_SETTINGS,
    ).blocks(spark)


def fit_until_converged(
    spark: SparkSession,
    data_dir: str,
    max_iterations: int = 100,
    tolerance: float = 0.001,
    output: str | None = None,
) -> DataFrame:
    """Run double k-means from 'grid' until the prototypes converge, save the model and history, and return the history."""
    settings = replace(
        DOUBLE_KMEANS_SETTINGS, iterations=max_iterations, tolerance=tolerance
    )
    fit = fit_blocks(
        read_observations(spark, data_dir),
        load_catalog_model(spark, data_dir, "grid"),
        settings,
    )
    save_model(
        spark,
        resolve_output_folder(spark, output, "converged-model"),
        fit.model,
        fit.report(),
    )
    return history_to_dataframe(spark, fit.history).select(
        "iteration", "convergence", "squared_error", "duration_ms"
    )


def shrinking_parabola(distance: int, iteration: int, iterations: int) -> float:
    """Evaluate a parabolic neighbourhood kernel whose cutoff radius decays from 3.1 blocks towards 1.1."""
    return max(0.0, 1 - (distance / (3.1 - 2 * iteration / iterations)) ** 2)


def fit_custom_kernel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit blocks from 'grid' with ten columns-first iterations, using the `shrinking_parabola` kernel."""
    settings = FitSettings(kernel=shrinking_parabola, step_order="columns_first")
    return fit_blocks(
        read_observations(spark, data_dir),
        load_catalog_model(spark, data_dir, "grid"),
        settings,
    ).blocks(spark)


def fit_wide_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit blocks from 'wide' on the 1,000-column matrix, with neighbourhood smoothing."""
    wide_df = read_table(spark, data_dir, "wide_rows")
    initial_model = load_catalog_model(spark, data_dir, "wide", WIDE_WIDTH)
    return fit_blocks(wide_df, initial_model, TOPOLOGICAL_SETTINGS).blocks(spark)


def fit_sparse_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit blocks from 'sparse' with double k-means on the usage log. Implicit zeros count but are never materialised."""
    usage_log = read_usage_log(spark, data_dir)
    initial_model = load_catalog_model(spark, data_dir, "sparse", usage_log.width)
    sparse_df = store_sparse_rows(
        usage_log, resolve_output_folder(spark, output, "usage-rows")
    )
    return fit_blocks(
        sparse_df, initial_model, DOUBLE_KMEANS_SETTINGS, SparseRows
    ).blocks(spark)


def fit_with_missing_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit blocks from 'base' with double k-means, skipping missing cells instead of dropping their rows."""
    observations_df = read_observations(spark, data_dir)
    initial_model = load_catalog_model(spark, data_dir, "base")
    return fit_blocks(
        observations_df, initial_model, DOUBLE_KMEANS_SETTINGS, IncompleteRows
    ).blocks(spark)


def fit_per_source(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit one double k-means model per source, each initialised from 'rival', and write the models to a table."""
    models_df = fit_per_group(
        read_observations(spark, data_dir),
        "source_id",
        load_catalog_model(spark, data_dir, "rival"),
    )
    squared_error = F.expr("IF(squared_error < 1e-9, 0D, squared_error)")
    stored_df = write_table(
        models_df, resolve_output_folder(spark, output, "source-models")
    )
    return stored_df.drop("prototypes").withColumn("squared_error", squared_error)


def continue_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit blocks from 'cold' in two consecutive three-iteration runs; the second restarts the temperature schedule."""
    settings = replace(TOPOLOGICAL_SETTINGS, iterations=3)
    initial_model = load_catalog_model(spark, data_dir, "cold")
    with cached_matrix(read_observations(spark, data_dir), WIDTH) as matrix:
        [first_fit] = train_together(matrix, [(initial_model, settings)])
        [second_fit] = train_together(matrix, [(first_fit.model, settings)])
    return second_fit.blocks(spark)


def resume_fit_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train from 'base', stop after four iterations, resume from the checkpoint and return each iteration's prototypes."""
    observations_df = read_observations(spark, data_dir)
    checkpoint_dir = resolve_output_folder(spark, output, "resumable-fit")
    fit_with_checkpoints(
        observations_df,
        checkpoint_dir,
        TOPOLOGICAL_SETTINGS,
        load_catalog_model(spark, data_dir, "base"),
        stop_after=4,
    )
    fit_with_checkpoints(observations_df, checkpoint_dir, TOPOLOGICAL_SETTINGS)
    return dataframe_from_rows(
        spark,
        "iteration int, row_cluster int, col_cluster int, prototype double, attempt int",
        (
            (iteration, *block, prototype, checkpoint.attempt)
            for iteration, checkpoint in enumerate(
                load_checkpoints(spark, checkpoint_dir)
            )
            for block, prototype in np.ndenumerate(checkpoint.model.prototypes)
        ),
    )


def train_save_score_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train 'base' on the observations and save it, then score the change feed using only the saved model."""
    output_dir = resolve_output_folder(spark, output, "train-and-score")
    fit = fit_blocks(
        read_observations(spark, data_dir),
        load_catalog_model(spark, data_dir, "base"),
        DOUBLE_KMEANS_SETTINGS,
    )
    save_model(spark, f"{output_dir}/model", fit.model, fit.report())
    feed_df = read_table(spark, data_dir, "row_arrivals")
    return store_message_scores(
        feed_df, WIDTH, f"{output_dir}/model", f"{output_dir}/scores"
    )


def run_fit_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run each training request and return its outcome. Trained models and rejection reasons are saved."""
    requests_df = read_table(spark, data_dir, "fit_requests")
    catalog_df = read_table(spark, data_dir, "block_models")
    output_dir = resolve_output_folder(spark, output, "requests")
    return run_requests(
        requests_df, catalog_df, read_observations(spark, data_dir), WIDTH, output_dir
    ).drop("reason")
