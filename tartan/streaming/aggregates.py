"""Running aggregates over the feed. Each message with a complete row is counted once, however late it arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tartan.frames import dataframe_from_rows
from tartan.models import BlockModel
from tartan.operators.assignment import assign_rows
from tartan.operators.blocks import (
    BLOCK_KEYS,
    BLOCK_SUMS_SCHEMA,
    compute_block_sums,
    compute_smoothed_prototypes,
)
from tartan.sources.keyed_table import KeyedTable, NumberedTableStore
from tartan.streaming.base import StreamJob, deduplicate_messages


class RunningPrototypes(StreamJob):
    """Maintains running block sums for a fixed model and publishes the smoothed prototypes after each batch."""

    SCHEMA = "row_cluster int, col_cluster int, n_cells bigint, prototype double"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: BlockModel,
        temperature: float = 0.9,
    ):
        super().__init__(spark, folder, model)
        self._temperature = temperature
        self._published = NumberedTableStore(spark, f"{folder}/prototypes", self.SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        deduped_df = deduplicate_messages(
            stream.filter("NOT withdrawn").select("arrival_id", "features")
        )
        return (
            compute_block_sums(deduped_df, self.model)
            .writeStream.outputMode("complete")
            .foreachBatch(self._publish)
        )

    def prototypes(self, batch_no: int | None = None) -> DataFrame:
        """Return the latest published `n_cells` and `prototype` for each block, optionally as of `batch_no`."""
        latest_batch_no = self._published.latest(up_to=batch_no)
        return (
            self._smooth([])
            if latest_batch_no is None
            else self._published.read(latest_batch_no)
        )

    def _publish(self, sums: DataFrame, batch_no: int) -> None:
        self._published.write(batch_no, self._smooth(sums.collect()).coalesce(1))

    def _smooth(self, block_sum_rows: list) -> DataFrame:
        sums = dataframe_from_rows(self.spark, BLOCK_SUMS_SCHEMA, block_sum_rows)
        smoothed = compute_smoothed_prototypes(
            sums, self.model, [self._temperature]
        ).join(sums, BLOCK_KEYS, "left")
        return smoothed.selectExpr(
            *BLOCK_KEYS, "coalesce(n_cells, 0) AS n_cells", "prototype"
        )


class HourlyClusterStats(StreamJob):
    """Maintains row counts and model error per cluster and `sent_at` hour. Each batch upserts only affected hours."""

    KEY = ("sent_day", "sent_hour", "row_cluster")
    SCHEMA = "sent_day date, sent_hour int, row_cluster int, n_rows bigint, mean_sq_dist double, max_sq_dist double"

    def __init__(self, spark: SparkSession, folder: str, model: BlockModel):
        super().__init__(spark, folder, model)
        # `n_rows` increases monotonically for each key, so it also serves as the version column.
        self._table = KeyedTable(
            spark,
            f"{folder}/hours",
            self.SCHEMA,
            self.KEY,
            ["n_rows"],
            "unix_date(sent_day)",
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        assigned_df = assign_rows(
            stream.filter("NOT withdrawn"), self.model
        ).selectExpr(
            "arrival_id",
            "to_date(sent_at) AS sent_day",
            "hour(sent_at) AS sent_hour",
            "row_cluster",
            "sq_dist",
        )
        agg_exprs = (
            F.expr("count(*) AS n_rows"),
            F.expr("avg(sq_dist) AS mean_sq_dist"),
            F.expr("max(sq_dist) AS max_sq_dist"),
        )
        hourly_stats = (
            deduplicate_messages(assigned_df).groupBy(*self.KEY).agg(*agg_exprs)
        )
        return hourly_stats.writeStream.outputMode("update").foreachBatch(self._store)

    def hours(self) -> DataFrame:
        """Return the current statistics for each day, hour and row cluster that has rows."""
        return self._table.read()

    def _store(self, updates: DataFrame, batch_no: int) -> None:
        self._table.upsert(batch_no + 1, updates)
