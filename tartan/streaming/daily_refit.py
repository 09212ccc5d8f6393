"""Incremental model training on each day's rows from the feed."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tartan.frames import ObservedDataFrame, dataframe_from_rows
from tartan.models import BlockModel
from tartan.operators.matrix import filter_complete_rows
from tartan.sources.model_store import (
    has_model,
    load_model,
    load_with_details,
    save_model,
)
from tartan.storage import exists, list_names, overwrite_partitions
from tartan.streaming.base import StreamJob, deduplicate_messages
from tartan.training.coclustering import BlockFit, run_iteration
from tartan.training.passes import build_uncached_matrix
from tartan.training.settings import DOUBLE_KMEANS_SETTINGS, FitSettings

ONE_ITERATION = replace(DOUBLE_KMEANS_SETTINGS, iterations=1)


class DailyRefit(StreamJob):
    """Saves one model version per `received_at` day, warm-started from the previous one and trained on that day's rows.

    Batches write their rows to daily partitions. A day is trained only once a later day arrives or `finish` is called,
    so results do not depend on batch boundaries. If late rows arrive for a trained day, that day and all later
    days are retrained from the preceding version, so no row is counted twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: BlockModel,
        settings: FitSettings = ONE_ITERATION,
    ):
        super().__init__(spark, folder, model, settings.to_dict())
        self._settings = settings

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        complete_df = filter_complete_rows(
            stream.filter("NOT withdrawn"), self.model.width
        )
        dated_df = complete_df.selectExpr(
            "arrival_id", "features", "to_date(received_at) AS day"
        )
        return deduplicate_messages(dated_df).writeStream.foreachBatch(self._file_batch)

    def finish(self) -> None:
        """Train through the latest day. Call this once all of that day's data has arrived."""
        self._train(self._days())

    def versions(self) -> dict[date, BlockModel]:
        """Return the model version for each trained day."""
        folders = {day: self._version_folder(day) for day in self._days()}
        return {
            day: load_model(self.spark, folder)
            for day, folder in folders.items()
            if has_model(self.spark, folder)
        }

    def blocks_by_day(self) -> DataFrame:
        """Return each block's `prototype` and `n_cols` for every daily model version."""
        schema = (
            "model struct<prototypes: array<array<double>>, col_clusters: array<int>>"
        )
        if exists(self.spark, f"{self.folder}/versions"):
            df = self.spark.read.json(
                f"{self.folder}/versions", schema, recursiveFileLookup=True
            )
            df = df.selectExpr(
                "date(element_at(split(_metadata.file_path, '/'), -2)) AS received_day",
                "model",
            )
        else:
            df = dataframe_from_rows(self.spark, f"received_day date, {schema}", [])
        return (
            df.selectExpr(
                "received_day",
                "model.col_clusters",
                "posexplode(model.prototypes) AS (row_cluster, row)",
            )
            .selectExpr("* EXCEPT (row)", "posexplode(row) AS (col_cluster, prototype)")
            .selectExpr(
                "* EXCEPT (col_clusters)",
                "size(filter(col_clusters, own -> own = col_cluster)) AS n_cols",
            )
        )

    def _days(self) -> list[date]:
        return [
            date.fromisoformat(name.removeprefix("day="))
            for name in list_names(self.spark, f"{self.folder}/rows")
        ]

    def _version_folder(self, day: date) -> str:
        return f"{self.folder}/versions/{day}"

    def _file_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        observed = ObservedDataFrame(
            batch_df.withColumn("batch", F.lit(batch_no)), "min(day) AS earliest"
        )
        overwrite_partitions(observed.rows, f"{self.folder}/rows", "day", "batch")
        self._train(self._days()[:-1], observed.values()["earliest"] or date.max)

    def _train(self, days: list[date], first_changed_day: date = date.max) -> None:
        """Update the model versions for `days`. Saved versions for days before `first_changed_day` remain valid."""
        n_up_to_date = sum(day < first_changed_day for day in days[:-1])
        while n_up_to_date and not has_model(
            self.spark, self._version_folder(days[n_up_to_date - 1])
        ):
            n_up_to_date -= 1
        model = (
            load_model(self.spark, self._version_folder(days[n_up_to_date - 1]))
            if n_up_to_date
            else self.model
        )
        for day in days[n_up_to_date:]:
            model = self._train_day(day, model)

    def _train_day(self, day: date, initial_model: BlockModel) -> BlockModel:
        folder = self._version_folder(day)
        rows_path = f"{self.folder}/rows/day={day}"
        inputs = {
            "start": initial_model.to_dict(),
            "batches": list_names(self.spark, rows_path),
        }
        if has_model(self.spark, folder):
            saved_model, saved_inputs = load_with_details(self.spark, folder)
            if saved_inputs == inputs:
                return saved_model
        matrix = build_uncached_matrix(
            self.spark.read.schema("features array<double>").parquet(rows_path)
        )
        fit = BlockFit(initial_model, self._settings)
        while not fit.finished:
            run_iteration(matrix, {0: fit})
        save_model(self.spark, folder, fit.model, inputs)
        return fit.model
