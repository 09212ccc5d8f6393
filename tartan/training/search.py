"""Model selection in few passes over the data: random restarts, model size search, and training on a sample."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tartan.errors import InvalidSettings, TooFewRows
from tartan.models import BlockModel
from tartan.operators.assignment import assign_rows_per_model
from tartan.operators.matrix import filter_complete_rows
from tartan.operators.sampling import sample_by_lowest_key, sample_fraction
from tartan.training.coclustering import BlockFit, fit_blocks, train_together
from tartan.training.passes import cached_matrix
from tartan.training.settings import DEFAULT_SEED, DOUBLE_KMEANS_SETTINGS, FitSettings
from tartan.training.starts import random_starts


def fit_random_starts(
    df: DataFrame,
    width: int,
    shapes: Sequence[tuple[int, int]],
    settings: FitSettings = DOUBLE_KMEANS_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> list[BlockFit]:
    """Train one randomly initialised model per (row clusters, column clusters) shape, sharing passes over the data."""
    starts = random_starts(df, width, shapes, seed)
    with cached_matrix(df, width) as matrix:
        fits = train_together(matrix, [(start.model, settings) for start in starts])
    for fit in fits:
        fit.n_left_out = matrix.n_left_out
    return fits


def select_best_fit(fits: Sequence[BlockFit]) -> BlockFit:
    """Return the fit with the lowest squared error, taking the first in case of a tie."""
    return min(fits, key=lambda fit: fit.totals.squared_error)


@dataclass(frozen=True)
class Candidate:
    """A trained model with its per-cell mean squared error on the training and holdout sets."""

    fit: BlockFit
    train_mse: float
    n_holdout: int
    holdout_mse: float


def evaluate_shapes(
    train_df: DataFrame,
    holdout_df: DataFrame,
    width: int,
    shapes: Sequence[tuple[int, int]],
    settings: FitSettings = DOUBLE_KMEANS_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> list[Candidate]:
    """Initialise and train one model per shape on `train_df` only, then score them all in one scan of `holdout_df`."""
    fits = fit_random_starts(train_df, width, shapes, settings, seed)
    scored_df = assign_rows_per_model(holdout_df, [fit.model for fit in fits])
    holdout_metrics = sorted(
        scored_df.groupBy("model_no").agg(F.count("*"), F.avg("sq_dist")).collect()
    )
    if not holdout_metrics:
        raise TooFewRows("there are no usable held-out rows to compare the models on")
    return [
        Candidate(
            fit,
            fit.totals.squared_error / fit.totals.n_rows / width,
            n_holdout,
            sq_dist / width,
        )
        for fit, (_, n_holdout, sq_dist) in zip(fits, holdout_metrics)
    ]


def select_simplest_candidate(
    candidates: Sequence[Candidate], max_mse_ratio: float = 1.1
) -> Candidate:
    """Select by fewest blocks, then fewest row clusters, within `max_mse_ratio` times the lowest holdout MSE."""
    mse_threshold = max_mse_ratio * min(
        candidate.holdout_mse for candidate in candidates
    )
    return min(
        (
            candidate
            for candidate in candidates
            if candidate.holdout_mse <= mse_threshold
        ),
        key=lambda candidate: (
            candidate.fit.model.prototypes.size,
            candidate.fit.model.n_row_clusters,
        ),
    )


def fit_on_sample(
    df: DataFrame,
    initial_model: BlockModel,
    settings: FitSettings = DOUBLE_KMEANS_SETTINGS,
    share: float = 0.1,
    min_rows: int = 2000,
    seed: int = DEFAULT_SEED,
) -> BlockFit:
    """Train on a uniform sample of the complete rows: the fraction `share` or `min_rows` rows, whichever is larger."""
    if not 0 < share <= 1:
        raise InvalidSettings(f"share must be above 0 and at most 1, but is {share}")
    complete_df = filter_complete_rows(df, initial_model.width)
    with cached_matrix(
        sample_fraction(complete_df, share, seed), initial_model.width
    ) as matrix:
        if matrix.n_rows >= max(min_rows, initial_model.n_row_clusters):
            return train_together(matrix, [(initial_model, settings)])[0]
    return fit_blocks(
        sample_by_lowest_key(complete_df, min_rows, seed), initial_model, settings
    )
