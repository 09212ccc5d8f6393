"""Column operators for co-clustering. A single aggregation by row cluster avoids transposing the matrix."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tartan.frames import broadcast_if_small
from tartan.functions.batches import TIE_TOLERANCE
from tartan.functions.distances import group_moments
from tartan.functions.vectors import lookup
from tartan.models import BlockModel
from tartan.operators.matrix import filter_complete_rows
from tartan.operators.profiles import profile_clusters


def compute_column_costs(rows: DataFrame, model: BlockModel) -> DataFrame:
    """Compute `sq_cost` per (col_index, col_cluster): the column's total squared error if assigned to that cluster."""
    blocks_df = broadcast_if_small(
        model.blocks(rows.sparkSession), 3 * model.prototypes.size
    )
    return (
        profile_clusters(rows, model.centres)
        .join(blocks_df, "row_cluster")
        .groupBy("col_index", "col_cluster")
        .agg(
            F.expr("sum(spread + n_cells * pow(mean_value - prototype, 2)) AS sq_cost")
        )
    )


def assign_columns(rows: DataFrame, model: BlockModel) -> DataFrame:
    """Assign each column to its lowest-cost cluster, returning `old_cluster`, `new_cluster` and the new `sq_cost`.

    Near ties are broken by the lowest cluster index.
    """
    return (
        compute_column_costs(rows, model)
        .selectExpr("*", "min(sq_cost) OVER (PARTITION BY col_index) AS least")
        .filter(f"sq_cost <= least * (1 + {TIE_TOLERANCE})")
        .groupBy("col_index")
        .agg(
            F.expr("min(col_cluster) AS new_cluster"),
            F.expr("min_by(sq_cost, col_cluster) AS sq_cost"),
        )
        .withColumn("old_cluster", lookup(model.col_clusters, "int", "col_index"))
        .select("col_index", "old_cluster", "new_cluster", "sq_cost")
    )


def compute_column_relevance(rows: DataFrame, model: BlockModel) -> DataFrame:
    """Decompose each column's `total_ss` into sums of squares between and within row clusters.

    `relevance` is `between_ss / total_ss`: near 0 for noise, near 1 for a column explained by the
    clusters, and null for a constant column.
    """
    return (
        profile_clusters(rows, model.centres)
        .selectExpr(
            "*",
            "sum(n_cells * mean_value) OVER (PARTITION BY col_index) / sum(n_cells) OVER (PARTITION BY col_index)"
            " AS overall",
        )
        .groupBy("col_index")
        .agg(
            F.expr("sum(spread) AS within_ss"),
            F.expr("sum(n_cells * pow(mean_value - overall, 2)) AS between_ss"),
            F.expr("min(min_value) < max(max_value) AS varies"),
        )
        .withColumn("col_cluster", lookup(model.col_clusters, "int", "col_index"))
        .selectExpr(
            "col_index",
            "col_cluster",
            "IF(varies, within_ss + between_ss, 0D) AS total_ss",
            "IF(varies, between_ss, 0D) AS between_ss",
            "IF(varies, try_divide(between_ss, within_ss + between_ss), NULL) AS relevance",
        )
    )


def compress_rows(rows: DataFrame, model: BlockModel) -> DataFrame:
    """Return `mean_value` and the squared reconstruction error (`lost`) per row and non-empty column cluster."""
    return (
        filter_complete_rows(rows, model.width)
        .withColumn("moments", group_moments(model.col_clusters))
        .selectExpr(
            "row_id",
            "posexplode(arrays_zip(moments.means, moments.spreads)) AS (group_no, moment)",
        )
        .withColumn(
            "col_cluster", lookup(np.unique(model.col_clusters), "int", "group_no")
        )
        .selectExpr(
            "row_id",
            "col_cluster",
            "IF(abs(moment.means) < 1e-9, 0D, moment.means) AS mean_value",
            "IF(moment.spreads < 1e-9, 0D, moment.spreads) AS lost",
        )
    )
