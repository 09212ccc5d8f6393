"""Per-iteration metrics for a training run."""

import time
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from tartan.frames import dataframe_from_rows
from tartan.training.settings import Schedule

# Prototype changes below this are floating-point noise caused by summation order.
CONVERGENCE_EPSILON = 1e-12


@dataclass
class Iteration:
    """Metrics for one completed iteration. The resulting model's `squared_error` is filled in by the next pass."""

    iteration: int
    temperature: float
    convergence: float
    duration_ms: int
    squared_error: float | None = None


def record_iteration(
    history: list[Iteration], schedule: Schedule, convergence: float, start_time: float
) -> None:
    """Append the iteration that just ended to `history`. `start_time` must come from `time.monotonic()`."""
    iteration = len(history)
    duration_ms = int(1000 * (time.monotonic() - start_time))
    convergence = float(convergence) if convergence >= CONVERGENCE_EPSILON else 0.0
    history.append(
        Iteration(iteration, schedule.temperature(iteration), convergence, duration_ms)
    )


def is_finished(history: Sequence[Iteration], schedule: Schedule) -> bool:
    """Return whether the run has converged or reached its iteration limit."""
    converged = (
        bool(history)
        and schedule.tolerance is not None
        and history[-1].convergence <= schedule.tolerance
    )
    return converged or len(history) >= schedule.iterations


def summarize_history(history: Sequence[Iteration]) -> dict:
    """Return the iteration count, final convergence value and total duration."""
    return {
        "iterations": len(history),
        "convergence": history[-1].convergence if history else None,
        "duration_ms": sum(entry.duration_ms for entry in history),
    }


def history_to_dataframe(
    spark: SparkSession, history: Sequence[Iteration]
) -> DataFrame:
    """Return the history as a DataFrame with one row per iteration."""
    schema = "iteration int, temperature double, convergence double, duration_ms bigint, squared_error double"
    return dataframe_from_rows(spark, schema, map(astuple, history))
