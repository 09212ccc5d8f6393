"""Retraining of a live model: cluster labels stay stable, and a candidate is promoted only if it is better.

A release folder holds `versions/N.json` manifests, each pointing to a folder under `data/` with a model, its cluster
labels and its assignments. The manifest is written last and all files are immutable, so publishing a version is atomic.
`attempts/` holds the report of every candidate, including rejected ones.
"""

import logging
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tartan.errors import InvalidModel
from tartan.frames import cached
from tartan.functions.batches import TIE_TOLERANCE
from tartan.functions.distances import nearest_centre
from tartan.functions.vectors import lookup
from tartan.models import BlockModel
from tartan.operators.assignment import score_rows
from tartan.operators.matrix import filter_complete_rows, infer_matrix_width
from tartan.sources.feed import apply_change_feed
from tartan.sources.model_store import load_with_details, save_model
from tartan.storage import SnapshotLog, stage, generate_unique_name, write_json
from tartan.training.coclustering import fit_blocks
from tartan.training.renumbering import match_cluster_labels
from tartan.training.settings import DOUBLE_KMEANS_SETTINGS, FitSettings

log = logging.getLogger(__name__)

# Renumbering builds an in-memory contingency matrix with a count for every (old, new) cluster pair.
MAX_RENUMBERED_CLUSTERS = 2000


@dataclass(frozen=True)
class Release:
    """A model whose row cluster k is published with the label `numbers[k]`. Ties are broken by k, as in training."""

    model: BlockModel
    numbers: list[int]

    def number_of(self, cluster_col: str) -> Column:
        """Map a column of the model's internal cluster indices to the published labels."""
        return lookup(self.numbers, "int", cluster_col)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the published `row_cluster` and `sq_dist` to batch or streaming rows; both are null for invalid rows."""
        return score_rows(df, self.model, TIE_TOLERANCE).withColumn(
            "row_cluster", self.number_of("row_cluster")
        )


class ReleaseRegistry:
    """The versions in a release folder, numbered from 1. The latest is live, and is the default when none is given."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._versions = SnapshotLog(spark, f"{folder}/versions")

    def versions(self) -> list[int]:
        """Return the published versions in ascending order."""
        return self._versions.numbers()

    def load(self, version: int | None = None) -> Release:
        """Load a version's model and cluster labels."""
        model, metadata = load_with_details(self._spark, f"{self._data(version)}/model")
        return Release(model, metadata["numbers"])

    def assignments(self, version: int | None = None) -> DataFrame:
        """Read the assignments (row_id, row_cluster, sq_dist) saved when a version was published."""
        return self._spark.read.parquet(f"{self._data(version)}/assignments")

    def publish(
        self,
        version: int,
        release: Release,
        assignments_df: DataFrame,
        metadata: dict | None = None,
    ) -> None:
        """Publish a new live version. Fails if a concurrent run has already taken the version number."""
        data_path = f"data/{generate_unique_name()}"
        assignments_df.write.parquet(f"{self._folder}/{data_path}/assignments")
        metadata = {**(metadata or {}), "numbers": release.numbers}
        save_model(
            self._spark, f"{self._folder}/{data_path}/model", release.model, metadata
        )
        self._versions.add(version, {"data": data_path})

    def roll_back(self, version: int) -> int:
        """Republish an earlier version as the live one, and return its new version number."""
        manifest = self._document(version)
        self._versions.add(new_version := self.versions()[-1] + 1, manifest)
        return new_version

    def _document(self, version: int | None) -> dict:
        versions = self.versions()
        if not versions or version not in (None, *versions):
            raise InvalidModel(
                f"{self._folder} has no version{'' if version is None else f' {version}'}"
            )
        return self._versions.read(version or versions[-1])

    def _data(self, version: int | None) -> str:
        return f"{self._folder}/{self._document(version)['data']}"


def _evaluate_candidate(
    scores_df: DataFrame, live_release: Release, model: BlockModel
) -> tuple[Release, dict]:
    """Return the candidate with stable labels and comparison metrics, from one small aggregate of counts and errors."""
    cluster_pairs = scores_df.groupBy(
        "candidate.cluster", live_release.number_of("live.cluster")
    )
    totals = cluster_pairs.agg(
        F.count("*"), F.sum("live.sq_dist"), F.sum("candidate.sq_dist")
    ).toArrow()
    new_clusters, old_labels, counts, live_errors, candidate_errors = (
        column.to_numpy() for column in totals.columns
    )
    contingency = np.zeros(
        (model.n_row_clusters, max(live_release.numbers) + 1), dtype=np.int64
    )
    contingency[new_clusters, old_labels] = counts
    labels = match_cluster_labels(contingency)
    return Release(model, labels.tolist()), {
        "live_error": float(live_errors.sum()),
        "candidate_error": float(candidate_errors.sum()),
        "n_used": int(counts.sum()),
        "n_changed": int(counts[labels[new_clusters] != old_labels].sum()),
    }


def release_model(
    df: DataFrame,
    changes_df: DataFrame,
    live_model: BlockModel | None,
    initial_model: BlockModel,
    folder: str,
    settings: FitSettings = DOUBLE_KMEANS_SETTINGS,
    width: int | None = None,
) -> tuple[DataFrame, dict]:
    """Apply the change feed, train a candidate from `initial_model`, and release it if it lowers the error.

    `live_model` becomes version 1 of an empty folder. After that, the folder's live version is the baseline.
    Improvements within rounding tolerance are ignored, so rerunning the job releases nothing. Both models must match
    `width`, which defaults to the most common row width.

    Returns each valid row's `old_cluster`, its `row_cluster` and `sq_dist` under the model that is live after the run,
    and a `released` flag that is true if that model is the candidate. Also returns the report, in which `n_changed`
    counts the rows that get a different cluster label under the candidate.
    """
    spark = df.sparkSession
    registry = ReleaseRegistry(df.sparkSession, folder)
    version = max(registry.versions(), default=0)
    if live_model is None or version:
        current = registry.load(version or None)
    else:
        current = Release(live_model, list(range(live_model.n_row_clusters)))
    if max(initial_model.n_row_clusters, *current.numbers) > MAX_RENUMBERED_CLUSTERS:
        raise InvalidModel(
            f"a released model has at most {MAX_RENUMBERED_CLUSTERS} row clusters"
        )
    with cached(apply_change_feed(df, changes_df)) as matrix_df:
        width = width or infer_matrix_width(matrix_df)
        current.model.require_width(width)
        fit = fit_blocks(
            matrix_df, initial_model.require_width(width), settings, from_cache=True
        )
        models = {"live": current.model, "candidate": fit.model}
        matches = (
            nearest_centre(model.centres, TIE_TOLERANCE).alias(name)
            for name, model in models.items()
        )
        scores_df = stage(
            filter_complete_rows(matrix_df, width).select("row_id", *matches),
            "release-scores",
        )

    def select_assignments(
        release: Release, name: str, *extra_cols: Column
    ) -> DataFrame:
        cluster_label = release.number_of(f"{name}.cluster").alias("row_cluster")
        return scores_df.select("row_id", *extra_cols, cluster_label, f"{name}.sq_dist")

    candidate, report = _evaluate_candidate(scores_df, current, fit.model)
    is_better = report["candidate_error"] < report["live_error"] * (1 - TIE_TOLERANCE)
    if not version:
        registry.publish(version := 1, current, select_assignments(current, "live"))
    if is_better:
        registry.publish(
            version := version + 1,
            candidate,
            select_assignments(candidate, "candidate"),
            fit.report(),
        )
    report |= {
        "n_left_out": fit.n_left_out,
        "released": is_better,
        "live_version": version,
    }
    write_json(spark, f"{folder}/attempts/{generate_unique_name()}.json", report)
    log.info("%s: %s", folder, report)
    selected = (candidate, "candidate") if is_better else (current, "live")
    result_df = select_assignments(
        *selected, current.number_of("live.cluster").alias("old_cluster")
    )
    return result_df.withColumn("released", F.lit(is_better)), report
