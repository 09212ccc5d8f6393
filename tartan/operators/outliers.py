"""Find cluster exemplars, outlier rows and outlier cells."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tartan.frames import broadcast_if_small, cached
from tartan.functions.distances import nearest_centre_and_worst_column
from tartan.functions.vectors import lookup
from tartan.models import BlockModel
from tartan.operators.assignment import assign_rows, assign_cells, with_match_columns
from tartan.operators.blocks import BLOCK_KEYS, compute_block_moments
from tartan.operators.matrix import filter_complete_rows
from tartan.operators.ordering import with_positions


def find_cluster_exemplars(rows: DataFrame, model: BlockModel, top_n: int) -> DataFrame:
    """Return each cluster's `top_n` nearest rows, ranked from 1 in `place`. Tasks shuffle only their local top N."""
    rank_expr = (
        "row_number() OVER (PARTITION BY row_cluster ORDER BY sq_dist, row_id) AS place"
    )
    return (
        assign_rows(rows, model)
        .selectExpr("*", rank_expr)
        .filter(f"place <= {top_n:d}")
    )


def find_outlier_rows(
    rows: DataFrame, model: BlockModel, one_in: int = 100
) -> DataFrame:
    """Return the farthest `ceil(n_rows / one_in)` rows of each cluster, with their rank (`place`) and `worst_col`.

    A quantile sketch sets a distance threshold per cluster that keeps about twice the required rows, even at
    its maximum error. Only these candidates go through a distributed sort, and the result is exact.
    """
    match = nearest_centre_and_worst_column(model.centres)
    scored_df = with_match_columns(
        filter_complete_rows(rows, model.width), match
    ).select("row_id", "row_cluster", "sq_dist", "worst_col")
    thresholds = np.zeros(model.n_row_clusters)
    outlier_counts = np.zeros(model.n_row_clusters, dtype=np.int64)
    with cached(scored_df):
        threshold_expr = F.percentile_approx(
            "sq_dist", max(0.0, 1 - 2 / one_in), 20 * one_in
        )
        for row_cluster, n_rows, distance in (
            scored_df.groupBy("row_cluster").agg(F.count("*"), threshold_expr).collect()
        ):
            thresholds[row_cluster], outlier_counts[row_cluster] = distance, -(
                -n_rows // one_in
            )
        candidates_df = scored_df.filter(
            F.col("sq_dist") >= lookup(thresholds, "double", "row_cluster")
        )
        ranked = with_positions(
            candidates_df.selectExpr("*", "-sq_dist AS fit"),
            "fit",
            "row_id",
            cluster="row_cluster",
        )
    return ranked.rows.filter(
        F.col("cluster_pos") < lookup(outlier_counts, "bigint", "row_cluster")
    ).selectExpr(
        "row_id", "row_cluster", "cluster_pos + 1 AS place", "sq_dist", "worst_col"
    )


def find_outlier_cells(
    rows: DataFrame, model: BlockModel, threshold: float = 5.0
) -> DataFrame:
    """Return cells more than `threshold` standard deviations from their block's mean, with the z-score in `score`."""
    moments_df = (
        compute_block_moments(rows, model)
        .filter("min_value < max_value")
        .select(*BLOCK_KEYS, "mean_value", "std_value")
    )
    return (
        assign_cells(rows, model, "row_id")
        .join(broadcast_if_small(moments_df, 4 * model.prototypes.size), BLOCK_KEYS)
        .withColumn("score", F.expr("try_divide(cell_value - mean_value, std_value)"))
        .filter(F.abs("score") > threshold)
        .select("row_id", "col_index", *BLOCK_KEYS, "cell_value", "score")
    )
