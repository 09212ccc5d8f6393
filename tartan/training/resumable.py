"""Training with a checkpoint after every iteration, so that a stopped or failed run can be resumed."""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tartan.errors import InvalidModel
from tartan.models import BlockModel
from tartan.sources.model_store import load_with_details, pin_model, save_model
from tartan.training.coclustering import BlockFit, run_iteration, score
from tartan.training.history import Iteration
from tartan.training.passes import cached_matrix
from tartan.training.settings import FitSettings


@dataclass(frozen=True)
class IterationCheckpoint:
    """The model and training history after an iteration, with the 1-based number of the attempt that ran it."""

    model: BlockModel
    history: list[Iteration]
    attempt: int


def load_checkpoints(
    spark: SparkSession, checkpoint_dir: str
) -> list[IterationCheckpoint]:
    """Load checkpoints in iteration order, stopping at the first missing or partially written one."""
    checkpoints = []
    while True:
        try:
            model, details = load_with_details(
                spark, f"{checkpoint_dir}/iteration-{len(checkpoints)}"
            )
        except InvalidModel:
            return checkpoints
        checkpoints.append(
            IterationCheckpoint(
                model,
                [Iteration(**entry) for entry in details["history"]],
                details["attempt"],
            )
        )


def fit_with_checkpoints(
    df: DataFrame,
    checkpoint_dir: str,
    settings: FitSettings,
    initial_model: BlockModel | None = None,
    stop_after: int | None = None,
) -> BlockFit:
    """Train from `initial_model`, or resume the run in `checkpoint_dir` at its next iteration and temperature.

    Training stops early after `stop_after` iterations, counted across all attempts. `initial_model` is optional
    when resuming. Resuming fails if the settings or the initial model differ from those of the original run.
    """
    spark = df.sparkSession
    if initial_model is None:
        initial_model, _ = load_with_details(spark, f"{checkpoint_dir}/start")
    pin_model(spark, f"{checkpoint_dir}/start", initial_model, settings.to_dict())

    latest = (
        load_checkpoints(spark, checkpoint_dir)
        or [IterationCheckpoint(initial_model, [], 0)]
    )[-1]
    fit = BlockFit(latest.model, settings, latest.history)
    with cached_matrix(df, initial_model.width) as matrix:
        matrix.require_rows(initial_model.n_row_clusters)
        while not fit.finished and (
            stop_after is None or len(fit.history) < stop_after
        ):
            run_iteration(matrix, {0: fit})
            details = {
                "attempt": latest.attempt + 1,
                "history": [asdict(entry) for entry in fit.history],
            }
            save_model(
                spark,
                f"{checkpoint_dir}/iteration-{len(fit.history) - 1}",
                fit.model,
                details,
            )
        score(matrix, {0: fit})
    fit.n_left_out = matrix.n_left_out
    return fit
