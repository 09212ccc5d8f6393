"""DataFrame helpers that distinguish small, model-sized tables from full datasets."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tartan.errors import TartanError

MAX_BROADCAST_VALUES = 4_000_000


def dataframe_from_columns(
    spark: SparkSession, schema: str, *columns: Sequence
) -> DataFrame:
    """Create a small DataFrame from columns. Spark knows its size and reads it without Python workers."""
    fields = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(columns) or [[] for _ in fields], names=fields.names), fields
    )


def dataframe_from_rows(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from rows."""
    return dataframe_from_columns(spark, schema, *zip(*rows))


def broadcast_if_small(frame: DataFrame, n_values: int) -> DataFrame:
    """Add a broadcast hint if `frame`, known to hold `n_values` values, is small; otherwise allow a shuffle join."""
    return F.broadcast(frame) if n_values <= MAX_BROADCAST_VALUES else frame


def ensure_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition `frame` if it has so few partitions that expensive work would leave at least half the cores idle."""
    n_cores = frame.sparkSession.sparkContext.defaultParallelism
    return (
        frame.repartition(n_cores)
        if 2 * frame.rdd.getNumPartitions() <= n_cores
        else frame
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising instead of truncating if it has more than `limit` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TartanError(f"there are more than {limit} {description}")
    return rows


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache `frame` within the block. Lineage is preserved, so partitions on a lost executor are recomputed."""
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


class ObservedDataFrame:
    """Wrap `frame` so that the first action on `rows` also computes the SQL `aggregates`, without an extra scan."""

    def __init__(self, frame: DataFrame, *aggregates: str):
        self._frame = frame
        self._aggregates = aggregates
        self._observation = Observation()
        self.rows = frame.observe(self._observation, *map(F.expr, aggregates))

    def values(self) -> dict:
        """Return the observed metrics by name, blocking until an action has run."""
        try:
            return self._observation.get
        except Py4JJavaError:
            # Adaptive query execution prunes empty stages from the plan, along with their metrics.
            return self._frame.selectExpr(*self._aggregates).first().asDict()
