"""Consensus clustering over subsampled fits, with a confidence score for every row and column.

Each fit votes for one cluster per member. Cluster labels are not comparable across fits, so the votes are
one-hot encoded and clustered with k-means: two members are close when many fits assign them to the same
cluster (Topchy, Jain and Punch, 2005). A consensus cluster's centre then holds, for each fit, the
fraction of its members that received each label. This gives a member's co-association with its cluster
(Monti et al., 2003) without computing a pairwise matrix.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tartan.errors import InvalidSettings, TooFewRows
from tartan.frames import dataframe_from_columns
from tartan.functions.batches import TIE_TOLERANCE, SparseRows, rank_centres
from tartan.functions.distances import nearest_centre
from tartan.functions.vectors import lookup
from tartan.models import BlockModel, UnitMap
from tartan.operators.assignment import with_match_columns
from tartan.operators.matrix import filter_complete_rows
from tartan.operators.sampling import draw_key
from tartan.storage import stage
from tartan.training.coclustering import train_together
from tartan.training.maps import fit_map, train_map
from tartan.training.passes import InMemoryMatrix, cached_matrix, flagged_runs
from tartan.training.settings import (
    DEFAULT_SEED,
    DOUBLE_KMEANS_SETTINGS,
    FitSettings,
    Schedule,
)
from tartan.training.starts import random_starts

# Each row's subsample membership is stored as a bitmask in one bigint.
MAX_FITS = 63
CONSENSUS_SCHEDULE = Schedule(iterations=20, tolerance=1e-4)


def fit_subsample_models(
    df: DataFrame,
    width: int,
    shape: tuple[int, int],
    n_fits: int,
    fraction: float,
    settings: FitSettings,
    seed: int,
) -> list[BlockModel]:
    """Train `n_fits` models, each on its own random `fraction` of one cached matrix. Return them best fit first."""
    if not (1 <= n_fits <= MAX_FITS and 0 < fraction <= 1):
        raise InvalidSettings(
            f"a consensus takes 1 to {MAX_FITS} fits, each on a share above 0 and at most 1"
        )
    starts = random_starts(df, width, [shape] * n_fits, seed)
    run_bitmask = sum(
        F.shiftleft((draw_key(seed, run + 1) < fraction).cast("bigint"), run)
        for run in range(n_fits)
    )
    with cached_matrix(
        df.withColumn("tag", run_bitmask), width, audience=flagged_runs
    ) as matrix:
        fits = train_together(matrix, [(start.model, settings) for start in starts])
    fits = [fit for fit in fits if fit.totals.n_rows]
    if not fits:
        raise TooFewRows("every resample is empty")
    return [
        fit.model
        for fit in sorted(
            fits, key=lambda fit: fit.totals.squared_error / fit.totals.n_rows
        )
    ]


def _initial_consensus_map(n_clusters: int, n_fits: int) -> UnitMap:
    return UnitMap.on_grid(np.eye(n_clusters, n_clusters * n_fits), n_clusters)


def compute_row_consensus(df: DataFrame, models: Sequence[BlockModel]) -> DataFrame:
    """Return each complete row's consensus `cluster` and `confidence`. All models must have the same shape."""
    n_clusters = models[0].n_row_clusters
    n_fits = len(models)
    vote_indexes = (
        nearest_centre(model.centres)["cluster"] + run * n_clusters
        for run, model in enumerate(models)
    )
    votes_df = filter_complete_rows(df, models[0].width).select(
        "row_id", F.array(*vote_indexes).alias("col_indexes")
    )
    votes_df = stage(votes_df, "votes").withColumn(
        "amounts", F.array_repeat(F.lit(1.0), n_fits)
    )
    fit = fit_map(
        votes_df,
        _initial_consensus_map(n_clusters, n_fits),
        CONSENSUS_SCHEDULE,
        smooth=False,
        layout=SparseRows,
    )
    return (
        with_match_columns(
            votes_df,
            nearest_centre(fit.model.points, TIE_TOLERANCE, SparseRows),
            "cluster",
        )
        .withColumn("shares", lookup(fit.totals.means, "array<double>", "cluster"))
        .selectExpr(
            "row_id AS member_id",
            "cluster",
            f"aggregate(col_indexes, 0D, (total, vote) -> total + shares[vote]) / {n_fits} AS confidence",
        )
    )


def compute_column_consensus(
    spark: SparkSession, models: Sequence[BlockModel]
) -> DataFrame:
    """Return each column's consensus `cluster` and `confidence`. The models hold the votes, so no data is scanned."""
    n_clusters = models[0].n_col_clusters
    n_fits = len(models)
    width = models[0].width
    vote_indexes = np.column_stack(
        [model.col_clusters + run * n_clusters for run, model in enumerate(models)]
    )
    votes = SparseRows(
        np.full(width, n_fits), vote_indexes.ravel(), np.ones(vote_indexes.size)
    )
    fit = train_map(
        InMemoryMatrix(votes),
        _initial_consensus_map(n_clusters, n_fits),
        CONSENSUS_SCHEDULE,
        smooth=False,
    )
    [clusters] = rank_centres(votes, fit.model.points, tolerance=TIE_TOLERANCE)
    confidences = fit.totals.means[clusters[:, None], vote_indexes].mean(axis=1)
    schema = "member_id bigint, cluster int, confidence double"
    return dataframe_from_columns(
        spark, schema, np.arange(width), clusters, confidences
    )


def compute_consensus_clusters(
    df: DataFrame,
    width: int,
    shape: tuple[int, int],
    n_fits: int = 12,
    fraction: float = 0.5,
    settings: FitSettings = DOUBLE_KMEANS_SETTINGS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return `axis`, `member_id` (row id or column index), `cluster` and `confidence` for each matrix row and column.

    Confidence is the probability, from 0 to 1, that a fit assigns the member to the same cluster as a
    randomly chosen member of its consensus cluster.
    """
    models = fit_subsample_models(df, width, shape, n_fits, fraction, settings, seed)
    row_consensus_df = compute_row_consensus(df, models).selectExpr(
        "'row' AS axis", "*"
    )
    return row_consensus_df.unionByName(
        compute_column_consensus(df.sparkSession, models).selectExpr(
            "'column' AS axis", "*"
        )
    )
