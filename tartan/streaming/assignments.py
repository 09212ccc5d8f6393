"""Streaming cluster assignment, written as an append-only message log or a table of each row's current cluster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tartan.frames import cached
from tartan.models import BlockModel
from tartan.operators.assignment import assign_rows, score_rows
from tartan.sources.feed import (
    VERSION_COLUMNS,
    VERSIONED_ID_SCHEMA,
    to_initial_versions,
    to_row_versions,
)
from tartan.sources.keyed_table import KeyedTable, get_latest_versions
from tartan.streaming.base import StreamJob, deduplicate_messages


class AssignmentLog(StreamJob):
    """Appends each non-withdrawal message exactly once, as assigned or, if its row is invalid, as quarantined.

    Both outcomes are partitions of one file sink, so each batch commits them atomically.
    """

    SCHEMA = "arrival_id bigint, row_id bigint, row_cluster int, sq_dist double, features array<double>, outcome string"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        outcomes = score_rows(stream.filter("NOT withdrawn"), self.model).selectExpr(
            "arrival_id",
            "row_id",
            "row_cluster",
            "sq_dist",
            "IF(row_cluster IS NULL, features, NULL) AS features",
            "IF(row_cluster IS NULL, 'quarantined', 'assigned') AS outcome",
        )
        sink = (
            deduplicate_messages(outcomes)
            .writeStream.format("parquet")
            .partitionBy("outcome")
        )
        return sink.option("path", f"{self.folder}/messages")

    def assignments(self) -> DataFrame:
        """Return `arrival_id`, `row_id`, `row_cluster` and `sq_dist` for the messages assigned so far."""
        return self._messages("assigned").drop("features")

    def quarantine(self) -> DataFrame:
        """Return `arrival_id`, `row_id` and `features` for the messages that could not be assigned."""
        return self._messages("quarantined").drop("row_cluster", "sq_dist")

    def _messages(self, outcome: str) -> DataFrame:
        messages = self.spark.read.schema(self.SCHEMA).parquet(
            f"{self.folder}/messages"
        )
        return messages.filter(f"outcome = '{outcome}'").drop("outcome")


class CurrentAssignments(StreamJob):
    """Maintains each row's cluster based on its latest message, ordered by (sent_at, arrival_id).

    A withdrawal or an invalid row is stored as a tombstone with a null cluster. This marks the row as deleted
    and prevents an older, late-arriving message from restoring it.
    """

    SCHEMA = f"{VERSIONED_ID_SCHEMA}, row_cluster int, sq_dist double"

    def __init__(self, spark: SparkSession, folder: str, model: BlockModel):
        super().__init__(spark, folder, model)
        self._table = KeyedTable(
            spark, f"{folder}/table", self.SCHEMA, ["row_id"], VERSION_COLUMNS
        )

    def load(self, matrix_df: DataFrame) -> None:
        """Initialize the table from the stored matrix before the first batch. No-op if it has already been written."""
        if self._table.step is None:
            with cached(
                assign_rows(to_initial_versions(matrix_df), self.model).drop("features")
            ) as assigned_df:
                self._table.load(assigned_df)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, messages: DataFrame, batch_no: int) -> None:
        """Upsert the latest message for each row in the batch."""
        scored_df = score_rows(to_row_versions(messages), self.model).drop("features")
        self._table.upsert(
            batch_no + 1, get_latest_versions(scored_df, ["row_id"], VERSION_COLUMNS)
        )

    def assignments(self) -> DataFrame:
        """Return each active row's `row_id`, `row_cluster`, `sq_dist` and `arrival_id` (null for the initial load)."""
        active_df = self._table.read().filter("row_cluster IS NOT NULL")
        return active_df.select("row_id", "arrival_id", "row_cluster", "sq_dist")
