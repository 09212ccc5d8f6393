"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import BooleanType

from tartan.models import BlockModel
from tartan.session import session_settings
from tartan.sources.model_store import pin_model

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
# Deduplication state never expires, so keep it on disk in RocksDB unless the session configures its own state store.
ROCKSDB_STATE_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _is_first_in_batch(ids: pa.Array) -> pa.Array:
    is_first = np.zeros(len(ids), dtype=bool)
    is_first[np.unique(ids.to_numpy(), return_index=True)[1]] = True
    return pa.array(is_first)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Deduplicate messages by `arrival_id`. Lateness is unbounded, so there is no watermark and late data is kept.

    Streaming deduplication has no map-side step, so tasks first drop duplicates within each Arrow
    batch. This prevents a repeatedly redelivered message from skewing the partition that holds its ID.
    """
    is_first = F.arrow_udf(_is_first_in_batch, BooleanType()).asNondeterministic()
    return messages.filter(is_first("arrival_id")).dropDuplicates(["arrival_id"])


class StreamJob(ABC):
    """A streaming job that keeps its state in `folder`, and refuses to continue that state with another model."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: BlockModel,
        settings: dict | None = None,
    ):
        pin_model(spark, f"{folder}/model", model, settings)
        self.spark = spark
        self.folder = folder
        self.model = model

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's query plan and sink."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every `interval` (e.g. "1 minute"). If unset, process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.writer(stream)
            .trigger(**trigger)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
        )
        is_store_configured = self.spark.conf.get(STATE_STORE_SETTING, None) is not None
        with session_settings(
            self.spark, {} if is_store_configured else ROCKSDB_STATE_SETTINGS
        ):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all pending input and block until the query terminates."""
        self.start(stream).awaitTermination()
