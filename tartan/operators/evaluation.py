"""Evaluate block models: error, agreement with class labels, cluster separation, model comparison and drift.

Each operator reduces the rows with one partial aggregation; window functions run only on that model-sized result.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tartan.frames import (
    broadcast_if_small,
    dataframe_from_columns,
    dataframe_from_rows,
)
from tartan.functions.distances import centre_distances, group_moments, nearest_centre
from tartan.functions.vectors import constant_array, lookup
from tartan.models import BlockModel
from tartan.operators.assignment import assign_rows, assign_rows_per_model
from tartan.operators.matrix import filter_complete_rows
from tartan.operators.profiles import profile_clusters


def _join_to_all_models(
    model_stats_df: DataFrame, models: Mapping[str, BlockModel]
) -> DataFrame:
    models_df = dataframe_from_rows(
        model_stats_df.sparkSession,
        "model_no int, model_name string, used_col_clusters int",
        (
            (model_no, name, np.count_nonzero(model.column_counts))
            for model_no, (name, model) in enumerate(models.items())
        ),
    )
    return models_df.join(
        broadcast_if_small(model_stats_df, len(models) * len(model_stats_df.columns)),
        "model_no",
        "left",
    )


def compute_cluster_errors(
    rows: DataFrame, model: BlockModel, tolerance: float = 0.0
) -> DataFrame:
    """Return `prototypes`, `col_clusters`, `n_rows` and `squared_error` per row cluster, including empty clusters."""
    errors_df = (
        assign_rows(rows, model, tolerance)
        .groupBy("row_cluster")
        .agg(F.expr("count(*) AS n_rows"), F.expr("sum(sq_dist) AS squared_error"))
    )
    return (
        dataframe_from_rows(
            rows.sparkSession,
            "row_cluster int, prototypes array<double>",
            enumerate(model.prototypes),
        )
        .withColumn("col_clusters", constant_array(model.col_clusters, "int"))
        .join(
            broadcast_if_small(errors_df, 3 * model.n_row_clusters),
            "row_cluster",
            "left",
        )
        .fillna(0, ["n_rows", "squared_error"])
    )


def compare_models(rows: DataFrame, models: Mapping[str, BlockModel]) -> DataFrame:
    """Rank named models of the same width by `squared_error` in a single scan.

    `explained` is the fraction of the total sum of squares around the global mean that a model explains.
    """
    width = next(iter(models.values())).width
    errors_df = (
        assign_rows_per_model(
            rows,
            list(models.values()),
            own=group_moments(np.zeros(width, dtype=np.int32)),
        )
        .groupBy("model_no")
        .agg(
            F.expr("sum(sq_dist) AS squared_error"),
            F.expr("int(count(DISTINCT row_cluster)) AS used_row_clusters"),
            F.expr(
                f"sum(own.spreads[0]) + {width} * count(*) * var_pop(own.means[0]) AS variation"
            ),
        )
    )
    return _join_to_all_models(errors_df, models).selectExpr(
        "model_name",
        "coalesce(squared_error, 0) AS squared_error",
        "1 - try_divide(squared_error, variation) AS explained",
        "coalesce(used_row_clusters, 0) AS used_row_clusters",
        "used_col_clusters",
        "row_number() OVER (ORDER BY squared_error, model_name) AS place",
    )


def build_contingency_table(rows: DataFrame, model: BlockModel) -> DataFrame:
    """Cross-tabulate row clusters against the labels in `cls`, with counts and per-cluster and per-class shares."""
    return (
        assign_rows(rows.filter("cls IS NOT NULL"), model)
        .groupBy("row_cluster", "cls")
        .agg(F.expr("count(*) AS n_rows"))
        .selectExpr(
            "*",
            "n_rows / sum(n_rows) OVER (PARTITION BY row_cluster) AS cluster_share",
            "n_rows / sum(n_rows) OVER (PARTITION BY cls) AS class_share",
        )
    )


def compute_class_agreement(
    rows: DataFrame, models: Mapping[str, BlockModel]
) -> DataFrame:
    """Score named models' row clusters against `cls`: purity, normalised mutual information and Rand indexes.

    Pair counts are derived from the contingency table without materializing row pairs. They count ordered
    pairs and use decimals because they would overflow a bigint at three billion rows.
    """
    contingency_df = (
        assign_rows_per_model(rows.filter("cls IS NOT NULL"), list(models.values()))
        .groupBy("model_no", "row_cluster", "cls")
        .agg(F.expr("count(*) AS n"))
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY model_no) AS total",
            "sum(n) OVER (PARTITION BY model_no, cls) AS in_class",
            "sum(n) OVER (PARTITION BY model_no, row_cluster) AS in_cluster",
            "row_number() OVER (PARTITION BY model_no, row_cluster ORDER BY n DESC) = 1 AS is_largest",
        )
    )
    pair_count_aliases = {
        "total": "pairs",
        "n": "both_pairs",
        "in_cluster": "cluster_pairs",
        "in_class": "class_pairs",
    }
    sums_df = contingency_df.groupBy("model_no").agg(
        F.expr("sum(n) AS n_rows"),
        F.expr("sum(IF(is_largest, n, 0)) AS n_pure"),
        F.expr("sum(n * ln((n / in_cluster) / (in_class / total))) AS information"),
        F.expr("sum(n * ln(total / in_cluster)) AS cluster_entropy"),
        F.expr("sum(n * ln(total / in_class)) AS class_entropy"),
        *(
            F.expr(f"sum(CAST(n AS decimal(16)) * ({size_column} - 1)) AS {name}")
            for size_column, name in pair_count_aliases.items()
        ),
    )
    disagreement_expr = "double(cluster_pairs + class_pairs - 2 * both_pairs)"
    chance_disagreement_expr = "double(cluster_pairs) * (pairs - class_pairs) + double(class_pairs) * (pairs - cluster_pairs)"
    return _join_to_all_models(sums_df, models).selectExpr(
        "model_name",
        "coalesce(n_rows, 0) AS n_rows",
        "n_pure / n_rows AS purity",
        "try_divide(information, sqrt(cluster_entropy * class_entropy)) AS nmi",
        f"1 - try_divide({disagreement_expr}, double(pairs)) AS rand_index",
        f"1 - try_divide({disagreement_expr} * pairs, {chance_disagreement_expr}) AS adjusted_rand",
    )


def compute_cluster_silhouette(rows: DataFrame, model: BlockModel) -> DataFrame:
    """Compute the mean silhouette score and the number of negative scores for each non-empty cluster.

    Scores are exact under squared Euclidean distance. A row's mean squared distance to a cluster's rows is its
    squared distance to their mean plus their variance, so two scans replace an all-pairs comparison.
    """
    profile_df = profile_clusters(rows, model.centres).select(
        "row_cluster", "col_index", "n_cells", "mean_value", "spread"
    )
    clusters, col_indices, counts, cell_means, within_ss = (
        column.to_numpy() for column in profile_df.toArrow().columns
    )
    means = model.centres
    sizes = np.zeros(model.n_row_clusters, dtype=np.int64)
    means[clusters, col_indices], sizes[clusters] = cell_means, counts
    variances = np.bincount(
        clusters, within_ss / counts, minlength=model.n_row_clusters
    ).tolist()
    variances = [variance if size else None for variance, size in zip(variances, sizes)]
    return (
        filter_complete_rows(rows, model.width)
        .select(
            nearest_centre(model.centres).alias("match"),
            centre_distances(means).alias("to_means"),
        )
        .select(
            "match.cluster",
            "to_means.sq_dists",
            constant_array(variances, "double").alias("variances"),
        )
        .withColumn("size", lookup(sizes, "bigint", "cluster"))
        .selectExpr(
            "cluster AS row_cluster",
            "(sq_dists[cluster] + variances[cluster]) * try_divide(size, size - 1) AS own",
            "array_min(transform(sq_dists, (sq_dist, k) -> IF(k = cluster, NULL, sq_dist + variances[k]))) AS other",
        )
        .selectExpr(
            "row_cluster",
            "coalesce(try_divide(other - own, greatest(own, other)), 0) AS silhouette",
        )
        .groupBy("row_cluster")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("avg(silhouette) AS mean_silhouette"),
            F.expr("count_if(silhouette < 0) AS n_negative"),
        )
    )


def compute_cluster_migration(
    rows: DataFrame, old_model: BlockModel, new_model: BlockModel
) -> DataFrame:
    """Count row and column cluster transitions between two models, flagging each old cluster's main destination."""
    new_model.require_width(old_model.width)
    row_transitions_df = filter_complete_rows(rows, old_model.width).select(
        F.lit("row").alias("axis"),
        nearest_centre(old_model.centres)["cluster"].alias("from_cluster"),
        nearest_centre(new_model.centres)["cluster"].alias("to_cluster"),
    )
    schema = "axis string, from_cluster int, to_cluster int"
    axes = ["column"] * old_model.width
    column_transitions_df = dataframe_from_columns(
        rows.sparkSession, schema, axes, old_model.col_clusters, new_model.col_clusters
    )
    source_window = "PARTITION BY axis, from_cluster"
    return (
        row_transitions_df.union(column_transitions_df)
        .groupBy("axis", "from_cluster", "to_cluster")
        .agg(F.expr("count(*) AS n_members"))
        .selectExpr(
            "*",
            f"n_members / sum(n_members) OVER ({source_window}) AS member_share",
            f"row_number() OVER ({source_window} ORDER BY n_members DESC, to_cluster) = 1 AS is_main",
        )
    )


def compute_weekly_drift(
    rows: DataFrame, model: BlockModel, time_column: str
) -> DataFrame:
    """Compute each row cluster's weekly share of rows, mean error and previous week's share. Weeks start on Monday."""
    dated_df = rows.filter(F.col(time_column).isNotNull()).withColumn(
        "week_start", F.trunc(F.to_date(time_column), "week")
    )
    previous_week_window = "PARTITION BY row_cluster ORDER BY unix_date(week_start) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    return (
        assign_rows(dated_df, model)
        .groupBy("week_start", "row_cluster")
        .agg(F.expr("count(*) AS n"), F.expr("avg(sq_dist) AS error"))
        .groupBy("week_start")
        .agg(
            F.expr("map_from_entries(collect_list((row_cluster, (n, error)))) AS used"),
            F.expr("sum(n) AS total"),
        )
        .selectExpr(
            "*", f"explode(sequence(0, {model.n_row_clusters - 1})) AS row_cluster"
        )
        .selectExpr(
            "week_start",
            "row_cluster",
            "coalesce(used[row_cluster].n, 0) AS n_rows",
            "coalesce(used[row_cluster].n, 0) / total AS week_share",
            "used[row_cluster].error AS mean_sq_dist",
        )
        .selectExpr(
            "*", f"max(week_share) OVER ({previous_week_window}) AS previous_share"
        )
    )
