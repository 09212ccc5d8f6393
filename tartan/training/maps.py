"""Vector prototype training: a batch self-organizing map, or plain k-means on the same units."""

import logging
import time
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tartan.functions.batches import DenseRows, Layout, sq_norms
from tartan.functions.vectors import lookup
from tartan.models import UnitMap
from tartan.training.history import (
    Iteration,
    is_finished,
    record_iteration,
    summarize_history,
)
from tartan.training.passes import ClusterTotals, Matrix, cached_matrix
from tartan.training.settings import Schedule
from tartan.training.steps import compute_smoothed_points

log = logging.getLogger(__name__)

CONVERGENCE_SCHEDULE = Schedule(iterations=100, tolerance=0.001)


@dataclass
class MapFit:
    """A trained map with its iteration history and the cluster totals for its final points."""

    model: UnitMap
    schedule: Schedule
    history: list[Iteration]
    totals: ClusterTotals
    n_left_out: int = 0

    def units(self, spark: SparkSession) -> DataFrame:
        """Return the map's units with the number of rows assigned to each."""
        return self.model.units(spark).withColumn(
            "n_rows", lookup(self.totals.sizes, "bigint", "unit_no")
        )

    def report(self) -> dict:
        """Return the training metadata to save with the map."""
        return {
            **summarize_history(self.history),
            "n_rows": self.totals.n_rows,
            "n_left_out": self.n_left_out,
            "settings": asdict(self.schedule),
            "history": [asdict(entry) for entry in self.history],
        }


def train_map(
    matrix: Matrix, initial_model: UnitMap, schedule: Schedule, smooth: bool = True
) -> MapFit:
    """Iteratively update the map's points to means of the rows, using one pass per iteration.

    With `smooth`, each row contributes to every unit, weighted by the grid distance from its best-matching
    unit (Kohonen's batch rule), and convergence is the points' total squared shift divided by the row count.
    Otherwise each point is the mean of its assigned rows, and convergence is the mean squared shift
    weighted by cluster size.
    """
    model = initial_model
    history = []
    start_time = time.monotonic()
    totals = matrix.totals({0: model.points})[0]
    while totals.n_rows and not is_finished(history, schedule):
        points = (
            compute_smoothed_points(totals, model, schedule.temperature(len(history)))
            if smooth
            else totals.means
        )
        sq_shifts = sq_norms(points - model.points)
        convergence = (
            sq_shifts.sum() if smooth else sq_shifts @ totals.sizes
        ) / totals.n_rows
        if sq_shifts.any():
            model = model.with_points(points)
            totals = matrix.totals({0: model.points})[0]
        record_iteration(history, schedule, convergence, start_time)
        history[-1].squared_error, start_time = totals.squared_error, time.monotonic()
    log.info("map trained: %s", summarize_history(history))
    return MapFit(model, schedule, history, totals)


def fit_map(
    df: DataFrame,
    initial_model: UnitMap,
    schedule: Schedule = Schedule(),
    smooth: bool = True,
    layout: Layout = DenseRows,
    from_cache: bool = False,
) -> MapFit:
    """Run `train_map` on the valid rows of `df`. Invalid rows are skipped and counted."""
    with cached_matrix(
        df, initial_model.width, layout, from_cache=from_cache
    ) as matrix:
        fit = train_map(matrix, initial_model, schedule, smooth)
    fit.n_left_out = matrix.n_left_out
    return fit
