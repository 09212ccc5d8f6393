"""Block model training, for a single model or for several that share passes over the data."""

import time
from collections.abc import Mapping, Sequence
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tartan.frames import dataframe_from_rows
from tartan.functions.batches import DenseRows, Layout
from tartan.models import BlockModel
from tartan.training.history import (
    Iteration,
    is_finished,
    record_iteration,
    summarize_history,
)
from tartan.training.passes import ClusterTotals, Matrix, cached_matrix
from tartan.training.settings import TOPOLOGICAL_SETTINGS, FitSettings
from tartan.training.steps import compute_block_prototypes, assign_col_clusters


class BlockFit:
    """State of one training run: its current model, iteration history and totals from the latest pass."""

    def __init__(
        self,
        model: BlockModel,
        settings: FitSettings,
        history: Sequence[Iteration] = (),
    ):
        self.model = model
        self.settings = settings
        self.history = list(history)
        self.totals: ClusterTotals | None = None
        self.n_left_out = 0
        # The hard kernel is constant across iterations, so an unchanged model has reached a fixed point.
        self.at_rest = False

    @property
    def finished(self) -> bool:
        """Whether the run has met its stopping criteria or has no input rows."""
        return is_finished(self.history, self.settings) or (
            self.totals is not None and self.totals.n_rows == 0
        )

    def move_columns(self) -> None:
        """Reassign each column to its lowest-cost cluster."""
        self.model = BlockModel(
            self.model.prototypes,
            assign_col_clusters(self.totals, self.model.prototypes),
        )

    def update_prototypes(self) -> None:
        """Recompute every block's prototype at this iteration's temperature."""
        col_clusters = self.model.col_clusters
        n_col_clusters = self.model.n_col_clusters
        prototypes = compute_block_prototypes(
            self.totals, col_clusters, n_col_clusters, self.settings, len(self.history)
        )
        self.model = BlockModel(prototypes, col_clusters)

    def blocks(self, spark: SparkSession) -> DataFrame:
        """Return one row per block with its prototype, row cluster size and column indexes."""
        col_indexes = [
            indexes.tolist()
            for indexes in np.split(
                self.model.column_order, np.cumsum(self.model.column_counts)
            )
        ]
        return dataframe_from_rows(
            spark,
            "row_cluster int, col_cluster int, prototype double, n_rows bigint, col_indexes array<int>",
            (
                (
                    row_cluster,
                    col_cluster,
                    prototype,
                    self.totals.sizes[row_cluster],
                    col_indexes[col_cluster],
                )
                for (row_cluster, col_cluster), prototype in np.ndenumerate(
                    self.model.prototypes
                )
            ),
        )

    def row_clusters(self, spark: SparkSession) -> DataFrame:
        """Return each row cluster's `prototypes`, `n_rows` and `squared_error`, with the model's `col_clusters`."""
        sizes = self.totals.sizes
        errors = self.totals.errors.sum(axis=1)
        return dataframe_from_rows(
            spark,
            "row_cluster int, prototypes array<double>, col_clusters array<int>, n_rows bigint, squared_error double",
            (
                (
                    row_cluster,
                    prototypes,
                    self.model.col_clusters,
                    sizes[row_cluster],
                    errors[row_cluster],
                )
                for row_cluster, prototypes in enumerate(self.model.prototypes)
            ),
        )

    def report(self) -> dict:
        """Return the training metadata to save with the model."""
        return {
            **summarize_history(self.history),
            "n_rows": self.totals.n_rows,
            "n_left_out": self.n_left_out,
            "settings": self.settings.to_dict(),
            "history": [asdict(entry) for entry in self.history],
        }


def _assign_rows(matrix: Matrix, fits: Mapping[int, BlockFit]) -> None:
    """Refresh each run's totals, skipping runs whose centres are unchanged since their last pass."""
    changed_centres = {}
    for run, fit in fits.items():
        centres = fit.model.centres
        if fit.totals is None or not np.array_equal(centres, fit.totals.centres):
            changed_centres[run] = centres
    if changed_centres:
        for run, totals in matrix.totals(changed_centres).items():
            fits[run].totals = totals


def score(matrix: Matrix, fits: Mapping[int, BlockFit]) -> None:
    """Assign rows using each run's current model and record the squared error in its history."""
    _assign_rows(matrix, fits)
    for fit in fits.values():
        if fit.history:
            fit.history[-1].squared_error = fit.totals.squared_error


def run_iteration(matrix: Matrix, fits: Mapping[int, BlockFit]) -> None:
    """Advance every unfinished run by one iteration, using at most two shared passes."""
    start_time = time.monotonic()
    score(matrix, fits)
    active_fits = {run: fit for run, fit in fits.items() if not fit.finished}
    previous_models = {run: fit.model for run, fit in active_fits.items()}
    fits_to_update = {run: fit for run, fit in active_fits.items() if not fit.at_rest}
    for fit in fits_to_update.values():
        if fit.settings.step_order == "four_step":
            fit.update_prototypes()
        fit.move_columns()
    _assign_rows(
        matrix,
        {
            run: fit
            for run, fit in fits_to_update.items()
            if fit.settings.step_order == "columns_first"
        },
    )
    for run, fit in fits_to_update.items():
        fit.update_prototypes()
        fit.at_rest = (
            fit.settings.kernel == "hard" and fit.model == previous_models[run]
        )
    for run, fit in active_fits.items():
        sq_shift = np.square(
            fit.model.prototypes - previous_models[run].prototypes
        ).sum()
        record_iteration(
            fit.history, fit.settings, sq_shift / fit.totals.n_rows, start_time
        )


def train_together(
    matrix: Matrix, runs: Sequence[tuple[BlockModel, FitSettings]]
) -> list[BlockFit]:
    """Train each (initial model, settings) pair to completion, in no more passes than the longest run needs alone."""
    fits = {
        run: BlockFit(initial_model, settings)
        for run, (initial_model, settings) in enumerate(runs)
    }
    while not all(fit.finished for fit in fits.values()):
        run_iteration(matrix, fits)
    score(matrix, fits)
    return list(fits.values())


def fit_blocks(
    df: DataFrame,
    initial_model: BlockModel,
    settings: FitSettings = TOPOLOGICAL_SETTINGS,
    layout: Layout = DenseRows,
    from_cache: bool = False,
) -> BlockFit:
    """Train on `df` from `initial_model`, which may be random, user-defined or previously trained.

    Rows that are invalid for the layout are skipped and counted. Convergence is the prototypes' squared
    change divided by the row count. Set `from_cache` if `df` is already cached, to avoid caching it again.
    """
    with cached_matrix(
        df, initial_model.width, layout, from_cache=from_cache
    ) as matrix:
        matrix.require_rows(initial_model.n_row_clusters)
        [fit] = train_together(matrix, [(initial_model, settings)])
    fit.n_left_out = matrix.n_left_out
    return fit
