"""The distributed pass used by all training: assign each row to a cluster, then aggregate by cluster and column.

These totals are the sufficient statistics for an iteration. Each task pre-aggregates its own partition, so
rows are never shuffled by cluster, skewed cluster sizes add no cost, and several models can share
one pass.
"""

import logging
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from tartan.errors import TooFewRows
from tartan.frames import cached
from tartan.functions.batches import (
    TIE_TOLERANCE,
    DenseRows,
    IncompleteRows,
    Layout,
    Rows,
    SparseRows,
    compute_cluster_totals,
)
from tartan.functions.vectors import is_complete, is_incomplete
from tartan.session import session_settings

log = logging.getLogger(__name__)

# Partial totals up to this many values are collected directly; larger ones are merged by a shuffle first.
MAX_UNMERGED_VALUES = 2_000_000
# Number of values per chunk in that shuffle.
MERGE_CHUNK_SIZE = 1024
# Number of values needed to justify the overhead of a task.
MIN_TASK_VALUES = 400_000
# Small Arrow batches fit in the CPU cache and let the JVM and Python work concurrently.
PASS_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}
TOTALS_SCHEMA = (
    StructType().add("run", IntegerType()).add("totals", ArrayType(DoubleType()))
)

RowRouter = Callable[
    [np.ndarray | None, Collection[int]], Iterable[tuple[int, np.ndarray | slice]]
]
"""Maps a batch's tags and the ids of the runs sharing a pass to (run id, row selector) pairs."""


def every_run(tags, runs):
    """Route every row to every run."""
    return ((run, slice(None)) for run in runs)


def tagged_run(tags, runs):
    """Route each row to the run whose id equals its tag."""
    return ((run, tags == run) for run in np.unique(tags).tolist() if run in runs)


def flagged_runs(tags, runs):
    """Route each row by bitmask: run n receives it if bit n of its tag is set."""
    return ((run, (tags >> run) & 1 == 1) for run in runs)


class ClusterTotals:
    """Aggregates from one pass for the rows assigned to each of `centres`.

    `sizes` holds each cluster's row count. Per cluster and column, `counts` holds the number of values,
    `sums` their sum and `errors` their squared error around the centre.
    """

    def __init__(self, centres: np.ndarray, packed_totals: np.ndarray):
        packed_totals = packed_totals.reshape(len(centres), -1)
        self.centres = centres
        self.sizes = packed_totals[:, 0].astype(np.int64)
        self.counts, self.sums, self.errors = (
            packed_totals[:, 1:].reshape(len(centres), 3, -1).swapaxes(0, 1)
        )
        self.n_rows = int(self.sizes.sum())
        self.squared_error = float(self.errors.sum())

    @property
    def means(self) -> np.ndarray:
        """Each cluster's column means, falling back to the centre for columns with no values."""
        return np.divide(
            self.sums, self.counts, out=self.centres.copy(), where=self.counts > 0
        )


class InMemoryMatrix:
    """A bounded set of rows held in local memory, such as one small source's rows within a task."""

    def __init__(self, rows: Rows):
        self._rows = rows

    def totals(self, centres: Mapping[int, np.ndarray]) -> dict[int, ClusterTotals]:
        """Compute the cluster totals for each run's centres."""
        return {
            run: ClusterTotals(points, compute_cluster_totals(self._rows, points))
            for run, points in centres.items()
        }


class SparkMatrix:
    """A distributed matrix with `n_tasks` partitions. Create one with `build_uncached_matrix` or `cached_matrix`."""

    def __init__(
        self,
        df: DataFrame,
        n_tasks: int,
        layout: Layout = DenseRows,
        audience: RowRouter = every_run,
    ):
        self._frame = df
        self._n_tasks = n_tasks
        self._layout = layout
        self._audience = audience

    def totals(
        self, centres: Mapping[int, np.ndarray], tolerance: float = TIE_TOLERANCE
    ) -> dict[int, ClusterTotals]:
        """Compute the cluster totals for all runs in one Spark job. Distances within `tolerance` count as ties."""
        totals_by_run = {
            run: np.zeros(len(points) + 3 * points.size)
            for run, points in centres.items()
        }
        aggregate_partition = partial(
            _compute_partition_totals,
            self._layout,
            self._audience,
            dict(centres),
            tolerance,
        )
        partials_df = self._frame.mapInArrow(aggregate_partition, TOTALS_SCHEMA)
        if self._n_tasks * sum(map(len, totals_by_run.values())) <= MAX_UNMERGED_VALUES:
            for run, values in zip(*partials_df.toArrow().columns):
                totals_by_run[run.as_py()] += values.values.to_numpy()
        else:
            chunks_df = partials_df.selectExpr(
                "*",
                f"explode(sequence(0, size(totals) - 1, {MERGE_CHUNK_SIZE})) AS start",
            )
            chunks_df = chunks_df.withColumn(
                "totals", F.expr(f"slice(totals, start + 1, {MERGE_CHUNK_SIZE})")
            )
            merged = (
                chunks_df.groupBy("run", "start")
                .applyInArrow(_sum_chunks, chunks_df.schema)
                .toArrow()
            )
            for run, values, offset in zip(*merged.columns):
                totals_by_run[run.as_py()][offset.as_py() :][
                    :MERGE_CHUNK_SIZE
                ] = values.values.to_numpy()
        return {
            run: ClusterTotals(centres[run], run_totals)
            for run, run_totals in totals_by_run.items()
        }


class CachedMatrix(SparkMatrix):
    """A cached matrix that also tracks its valid and skipped row counts."""

    def __init__(
        self,
        df: DataFrame,
        n_tasks: int,
        layout: Layout,
        audience: RowRouter,
        n_rows: int,
        n_left_out: int,
    ):
        super().__init__(df, n_tasks, layout, audience)
        self.n_rows, self.n_left_out = n_rows, n_left_out

    def require_rows(self, n_clusters: int) -> None:
        """Raise `TooFewRows` if there are fewer than `n_clusters` valid rows."""
        if self.n_rows < n_clusters:
            raise TooFewRows(
                f"{n_clusters} clusters need as many usable rows, but there are {self.n_rows}"
                f" ({self.n_left_out} more were left out)"
            )


Matrix = InMemoryMatrix | SparkMatrix


def _compute_partition_totals(
    layout: Layout,
    audience: RowRouter,
    centres: dict,
    tolerance: float,
    batches: Iterable,
):
    totals_by_run = {}
    width = next(iter(centres.values())).shape[1]
    with np.errstate(over="ignore", invalid="ignore"):
        for batch in batches:
            rows, valid_selector = layout.from_arrow(
                width, *batch.columns[: len(layout.COLUMNS)]
            )
            tags = (
                batch.column("tag").to_numpy()[valid_selector]
                if "tag" in batch.schema.names
                else None
            )
            for run, run_selector in audience(tags, centres):
                totals_by_run[run] = totals_by_run.get(
                    run, 0.0
                ) + compute_cluster_totals(rows[run_selector], centres[run], tolerance)
    if totals_by_run:
        totals = pa.array([run_totals.ravel() for run_totals in totals_by_run.values()])
        yield pa.record_batch(
            {"run": pa.array(list(totals_by_run), pa.int32()), "totals": totals}
        )


def _sum_chunks(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    total = sum(
        batch["totals"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
        for batch in batches
    )
    yield pa.record_batch(
        {"run": pa.repeat(key[0], 1), "totals": [total], "start": pa.repeat(key[1], 1)}
    )


def _is_usable(layout: Layout, width: int) -> Column:
    if layout is SparseRows:
        return F.lit(True)
    complete = is_complete(F.col("features"), width)
    return (
        complete | is_incomplete(F.col("features"), width)
        if layout is IncompleteRows
        else complete
    )


def _choose_task_count(n_values: int, n_partitions: int, n_cores: int) -> int:
    """Use one task per partition, unless the partitions are clearly too small or too few to keep the cores busy."""
    target_tasks = min(
        max(1, round(n_values / MIN_TASK_VALUES)), max(n_partitions, n_cores)
    )
    return (
        n_partitions
        if target_tasks / 1.5 <= n_partitions <= target_tasks * 1.5
        else target_tasks
    )


def build_uncached_matrix(rows: DataFrame) -> SparkMatrix:
    """Build a matrix that rescans the complete `rows` on every pass. Suits one or two passes over a stored table."""
    df = rows.selectExpr(*DenseRows.COLUMNS)
    return SparkMatrix(df, df.rdd.getNumPartitions())


@contextmanager
def cached_matrix(
    rows: DataFrame,
    width: int,
    layout: Layout = DenseRows,
    audience: RowRouter = every_run,
    from_cache: bool = False,
) -> Iterator[CachedMatrix]:
    """Cache a single copy of only the training columns for the duration of the `with` block.

    With `from_cache`, rows are read from the caller's existing cache and are not cached again. Any `audience`
    other than `every_run` also requires the integer column `tag`.
    """
    spark = rows.sparkSession
    columns = layout.COLUMNS if audience is every_run else (*layout.COLUMNS, "tag")
    with ExitStack() as stack, ExitStack() as initial_cache:
        df = rows.selectExpr(*columns).withColumn("usable", _is_usable(layout, width))
        if not from_cache:
            initial_cache.enter_context(cached(df))
        values_per_row = "size(amounts)" if layout is SparseRows else width
        stats_df = df.selectExpr(
            "usable", f"{values_per_row} AS n_values", "spark_partition_id() AS task"
        ).selectExpr(
            "count_if(usable)",
            "count_if(NOT usable)",
            "sum(n_values)",
            "max(task) - min(task) + 1",
        )
        n_rows, n_left_out, n_values, n_partitions = (
            stat or 0 for stat in stats_df.collect()[0]
        )
        (log.warning if n_left_out else log.info)(
            "training on %d rows; %d were left out", n_rows, n_left_out
        )

        df = (df.filter("usable") if n_left_out else df).drop("usable")
        n_tasks = _choose_task_count(
            n_values, n_partitions, spark.sparkContext.defaultParallelism
        )
        if n_tasks < n_partitions:
            df = df.coalesce(n_tasks)
        elif n_tasks > n_partitions and not from_cache:
            df = stack.enter_context(cached(df.repartition(n_tasks)))
            df.write.format("noop").mode("overwrite").save()
            initial_cache.close()
        stack.enter_context(session_settings(spark, PASS_SPARK_CONF))
        yield CachedMatrix(df, n_tasks, layout, audience, n_rows, n_left_out)
