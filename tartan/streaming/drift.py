"""Streaming scoring with drift detection. The model is retrained when its error degrades, without stopping the stream."""

import logging
import math
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tartan.frames import ObservedDataFrame, dataframe_from_rows
from tartan.functions.batches import LARGE_FLOAT, TIE_TOLERANCE
from tartan.models import BlockModel
from tartan.operators.assignment import score_rows
from tartan.operators.matrix import filter_complete_rows
from tartan.sources.keyed_table import NumberedTableStore
from tartan.sources.model_store import load_model, save_model
from tartan.storage import exists, read_json, write_json
from tartan.streaming.base import StreamJob, deduplicate_messages
from tartan.training.coclustering import fit_blocks
from tartan.training.settings import DOUBLE_KMEANS_SETTINGS, FitSettings

log = logging.getLogger(__name__)

# Errors are clamped to at least this fraction of the model's mean squared value to avoid log(0).
ERROR_FLOOR = 1e-9


class Errors(NamedTuple):
    """Moments of the per-row log squared errors. The log scale keeps the mean robust to outliers."""

    n_rows: int = 0
    total: float = 0.0
    squares: float = 0.0

    def plus(self, other: "Errors") -> "Errors":
        """Return the combined moments of both sets of rows."""
        return Errors(*map(sum, zip(self, other)))

    @property
    def mean(self) -> float:
        """The mean log error, i.e. the log of the geometric mean error."""
        return self.total / self.n_rows

    @property
    def standard_error(self) -> float:
        """The standard error of `mean`."""
        return math.sqrt(
            max(self.squares - self.total * self.mean, 0)
            / (self.n_rows - 1)
            / self.n_rows
        )


@dataclass
class DriftCheckpoint:
    """Monitor state after a micro-batch, with everything needed to process the next one.

    `window` holds the error moments of the batches since the last verdict. `expected` holds the baseline
    moments, from the first window scored by model `next_version`, once that window is complete.
    """

    batch_no: int = -1
    n_rows: int = 0
    mean_sq_dist: float | None = None
    model_version: int = 0
    verdict: str = "waiting"
    next_version: int = 0
    typical_error: float | None = None
    baseline: float | None = None
    window_start: int = 0
    window: Errors = Errors()
    expected: Errors = Errors()

    def __post_init__(self):
        self.window, self.expected = Errors(*self.window), Errors(*self.expected)


class DriftMonitor(StreamJob):
    """Scores each message once with the current model and checks for drift on each window of `min_rows` rows.

    The first window a model scores sets its 'baseline', so the baseline is out-of-sample. A later window is
    'steady' unless its geometric mean error exceeds `max_ratio` times the baseline and is more than
    `min_deviations` standard errors above it. In that case the model is warm-started on that window ('retrained')
    and the new version is used from the next batch on. Features are retained only for the current window.
    """

    WINDOW_SCHEMA = "arrival_id bigint, row_id bigint, features array<double>"
    SCORES_SCHEMA = "arrival_id bigint, row_id bigint, row_cluster int, sq_dist double, model_version int"
    CHECKS_SCHEMA = (
        "batch_no int, n_rows bigint, mean_sq_dist double, model_version int, verdict string, next_version int,"
        " typical_error double, baseline double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: BlockModel,
        max_ratio: float = 1.1,
        min_deviations: float = 3.0,
        min_rows: int = 1000,
        settings: FitSettings = DOUBLE_KMEANS_SETTINGS,
    ):
        thresholds = {
            "max_ratio": max_ratio,
            "min_deviations": min_deviations,
            "min_rows": min_rows,
        }
        super().__init__(spark, folder, model, thresholds | settings.to_dict())
        self._max_ratio = max_ratio
        self._min_deviations = min_deviations
        self._settings = settings
        self._min_rows = max(min_rows, model.n_row_clusters, 2)
        self._window = NumberedTableStore(spark, f"{folder}/window", self.WINDOW_SCHEMA)
        self._scores = NumberedTableStore(spark, f"{folder}/scores", self.SCORES_SCHEMA)

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        df = filter_complete_rows(
            stream_df.filter("NOT withdrawn"), self.model.width
        ).select("arrival_id", "row_id", "features")
        return deduplicate_messages(df).writeStream.foreachBatch(self.apply_batch)

    def apply_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        """Score a micro-batch and check for drift. State comes only from the previous checkpoint, so replays are idempotent."""
        previous = (
            DriftCheckpoint(
                **read_json(self.spark, f"{self.folder}/checks/{batch_no - 1}.json")
            )
            if batch_no
            else DriftCheckpoint()
        )
        open_window = (
            previous
            if previous.verdict == "waiting"
            else DriftCheckpoint(window_start=batch_no)
        )
        window_offset = batch_no - open_window.window_start
        self._window.write(window_offset, batch_df)
        mean_sq_dist, errors = self._score(
            self._window.read(window_offset), batch_no, previous.next_version
        )
        checkpoint = DriftCheckpoint(
            batch_no=batch_no,
            n_rows=errors.n_rows,
            mean_sq_dist=mean_sq_dist,
            model_version=previous.next_version,
            next_version=previous.next_version,
            window_start=open_window.window_start,
            window=open_window.window.plus(errors),
            expected=previous.expected,
        )
        if checkpoint.window.n_rows >= self._min_rows:
            self._decide(checkpoint)
        write_json(
            self.spark, f"{self.folder}/checks/{batch_no}.json", asdict(checkpoint)
        )

    def version(self, version_no: int) -> BlockModel:
        """Load a model version. Version 0 is the job's initial model."""
        return (
            load_model(self.spark, f"{self.folder}/versions/{version_no}")
            if version_no
            else self.model
        )

    def scores(self) -> DataFrame:
        """Return each message's `row_cluster` and `sq_dist`, and the `model_version` that scored it."""
        return self._scores.read(*self._scores.numbers())

    def checks(self) -> DataFrame:
        """Return one row per batch with its row count, error, model version and drift verdict."""
        if not exists(self.spark, f"{self.folder}/checks"):
            return dataframe_from_rows(self.spark, self.CHECKS_SCHEMA, [])
        return self.spark.read.json(f"{self.folder}/checks", self.CHECKS_SCHEMA)

    def _score(
        self, batch_df: DataFrame, batch_no: int, version: int
    ) -> tuple[float | None, Errors]:
        model = self.version(version)
        min_error = max(
            ERROR_FLOOR * float(np.square(model.centres).mean()), 1 / LARGE_FLOAT
        )
        log_error = f"ln(least(greatest(sq_dist, {min_error!r}D), {LARGE_FLOAT!r}D))"
        moments = (
            "count(*) AS n_rows",
            f"sum({log_error}) AS total",
            f"sum(pow({log_error}, 2)) AS squares",
        )
        scored = ObservedDataFrame(
            score_rows(batch_df, model, TIE_TOLERANCE).drop("features"),
            "avg(sq_dist) AS mean",
            *moments,
        )
        self._scores.write(
            batch_no, scored.rows.withColumn("model_version", F.lit(version))
        )
        metrics = scored.values()
        return metrics["mean"], Errors(*(metrics[name] or 0 for name in Errors._fields))

    def _decide(self, checkpoint: DriftCheckpoint) -> None:
        checkpoint.verdict = "steady" if checkpoint.expected.n_rows else "baseline"
        window = checkpoint.window
        expected = (
            checkpoint.expected if checkpoint.expected.n_rows else checkpoint.window
        )
        checkpoint.typical_error, checkpoint.baseline, checkpoint.expected = (
            math.exp(window.mean),
            math.exp(expected.mean),
            expected,
        )
        noise_threshold = self._min_deviations * math.hypot(
            window.standard_error, expected.standard_error
        )
        if window.mean - expected.mean <= max(
            math.log(self._max_ratio), noise_threshold
        ):
            return
        log.info(
            "batch %d: error %.6g against %.6g; training",
            checkpoint.batch_no,
            checkpoint.typical_error,
            checkpoint.baseline,
        )
        window_df = self._window.read(
            *range(checkpoint.batch_no - checkpoint.window_start + 1)
        )
        fit = fit_blocks(
            window_df, self.version(checkpoint.model_version), self._settings
        )
        checkpoint.verdict, checkpoint.next_version, checkpoint.expected = (
            "retrained",
            checkpoint.model_version + 1,
            Errors(),
        )
        save_model(
            self.spark,
            f"{self.folder}/versions/{checkpoint.next_version}",
            fit.model,
            fit.report(),
        )
