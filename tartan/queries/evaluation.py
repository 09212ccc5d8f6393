"""Queries that evaluate how well saved block models fit a matrix."""

from pyspark.sql import DataFrame, SparkSession

from tartan.operators import blocks, columns, evaluation, outliers
from tartan.queries import sql
from tartan.queries.tables import (
    WIDE_WIDTH,
    read_observations,
    read_table,
    load_catalog_model,
    load_catalog_models,
)


def block_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, mean, spread and error of each block of 'base' to show which are homogeneous."""
    return blocks.summarize_blocks(
        read_observations(spark, data_dir), load_catalog_model(spark, data_dir, "base")
    )


BLOCK_SUMMARY_SQL = f"""{sql.block_model_cte("base")}
SELECT b.row_cluster, b.col_cluster,
    (SELECT count(*) FROM assigned a WHERE a.row_cluster = b.row_cluster) AS n_rows,
    (SELECT count(*)::INT FROM cols WHERE cols.col_cluster = b.col_cluster) AS n_cols,
    avg(cell_value) AS mean_value, stddev_pop(cell_value) AS std_value, min(cell_value) AS min_value,
    max(cell_value) AS max_value, coalesce(sum(pow(cell_value - prototype, 2)), 0) AS squared_error
FROM blocks b LEFT JOIN cells USING (row_cluster, col_cluster) GROUP BY b.row_cluster, b.col_cluster"""


def approx_block_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each non-empty block of 'base'."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return blocks.estimate_block_quantiles(
        read_observations(spark, data_dir),
        load_catalog_model(spark, data_dir, "base"),
        quantiles,
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 1% of observations by error per cluster of 'base', each with its largest-residual column."""
    return outliers.find_outlier_rows(
        read_observations(spark, data_dir),
        load_catalog_model(spark, data_dir, "base"),
        one_in=100,
    )


OUTLIER_ROWS_SQL = f"""{sql.block_model_cte("base")}
SELECT row_id, row_cluster, row_number() OVER (PARTITION BY row_cluster ORDER BY sq_dist DESC, row_id) AS place,
    sq_dist, first(col_index ORDER BY abs(cell_value - prototype) DESC, col_index) AS worst_col
FROM cells JOIN blocks USING (row_cluster, col_cluster) GROUP BY row_id, row_cluster, sq_dist
QUALIFY place <= (count(*) OVER (PARTITION BY row_cluster) + 99) // 100"""


def outlier_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observation cells more than five standard deviations from the mean of their block in 'base'."""
    return outliers.find_outlier_cells(
        read_observations(spark, data_dir),
        load_catalog_model(spark, data_dir, "base"),
        threshold=5.0,
    )


OUTLIER_CELLS_SQL = f"""{sql.block_model_cte("base")}
SELECT row_id, col_index, row_cluster, col_cluster, cell_value,
    (cell_value - avg(cell_value) OVER block) / stddev_pop(cell_value) OVER block AS score
FROM cells WINDOW block AS (PARTITION BY row_cluster, col_cluster)
QUALIFY min(cell_value) OVER block < max(cell_value) OVER block AND abs(score) > 5"""


def cluster_exemplars(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the `count` observations closest to the centroid in each row cluster of 'base'."""
    exemplars_df = outliers.find_cluster_exemplars(
        read_observations(spark, data_dir),
        load_catalog_model(spark, data_dir, "base"),
        count,
    )
    return exemplars_df.select("row_cluster", "place", "row_id", "sq_dist", "cls")


EXEMPLARS_SQL = f"""{sql.block_model_cte("base")}
SELECT row_cluster, row_number() OVER (PARTITION BY row_cluster ORDER BY sq_dist, row_id)::INT AS place,
    row_id, sq_dist, cls
FROM assigned QUALIFY place <= 10"""


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved models of matching width by their squared error on the observations."""
    return evaluation.compare_models(
        read_observations(spark, data_dir), load_catalog_models(spark, data_dir)
    )


MODEL_RANKING_SQL = f"""{sql.block_models_cte("len(col_clusters) = 40")},
variation AS (SELECT var_pop(v) * count(*) AS total FROM (SELECT unnest(features) AS v FROM matrix))
SELECT model_name, sum(sq_dist) AS squared_error,
    1 - sum(sq_dist) / nullif((SELECT total FROM variation), 0) AS explained,
    count(DISTINCT row_cluster)::INT AS used_row_clusters,
    (SELECT count(DISTINCT col_cluster)::INT FROM cols WHERE cols.model_name = a.model_name) AS used_col_clusters,
    row_number() OVER (ORDER BY sum(sq_dist), model_name)::INT AS place
FROM assigned a GROUP BY model_name"""


def cluster_class_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contingency table of the row clusters of 'base' against the observations' class labels."""
    return evaluation.build_contingency_table(
        read_observations(spark, data_dir), load_catalog_model(spark, data_dir, "base")
    )


CLASS_TABLE_SQL = f"""{sql.block_model_cte("base")}
SELECT row_cluster, cls, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY row_cluster) AS cluster_share,
    count(*) / sum(count(*)) OVER (PARTITION BY cls) AS class_share
FROM assigned WHERE cls IS NOT NULL GROUP BY row_cluster, cls"""


def cluster_class_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement metrics between each saved model's row clusters and the observations' class labels."""
    return evaluation.compute_class_agreement(
        read_observations(spark, data_dir), load_catalog_models(spark, data_dir)
    )


CLASS_AGREEMENT_SQL = f"""{sql.block_models_cte("len(col_clusters) = 40", f"{sql.OBSERVATIONS} AND cls IS NOT NULL")},
total AS (SELECT count(*) AS n_rows, count(*) * (count(*) - 1) / 2 AS pairs FROM matrix),
joint AS (SELECT model_name, row_cluster, cls, count(*) AS n FROM assigned GROUP BY ALL),
clusters AS (SELECT model_name, row_cluster, sum(n) AS a, max(n) AS largest FROM joint GROUP BY ALL),
classes AS (SELECT model_name, cls, sum(n) AS b FROM joint GROUP BY ALL),
of_joint AS (
    SELECT model_name, sum(n * (n - 1) / 2) AS both_pairs, sum(n / n_rows * ln(n * n_rows / (a * b))) AS information
    FROM joint JOIN clusters USING (model_name, row_cluster) JOIN classes USING (model_name, cls), total GROUP BY ALL),
of_clusters AS (
    SELECT model_name, sum(largest) AS n_pure, sum(a * (a - 1) / 2) AS a_pairs, -sum(a / n_rows * ln(a / n_rows)) AS ha
    FROM clusters, total GROUP BY ALL),
of_classes AS (
    SELECT model_name, sum(b * (b - 1) / 2) AS b_pairs, -sum(b / n_rows * ln(b / n_rows)) AS hb
    FROM classes, total GROUP BY ALL)
SELECT model_name, n_rows, n_pure / n_rows AS purity, information / nullif(sqrt(ha * hb), 0) AS nmi,
    (pairs + 2 * both_pairs - a_pairs - b_pairs) / nullif(pairs, 0) AS rand_index,
    (both_pairs - a_pairs * b_pairs / nullif(pairs, 0))
        / nullif((a_pairs + b_pairs) / 2 - a_pairs * b_pairs / nullif(pairs, 0), 0) AS adjusted_rand
FROM of_joint JOIN of_clusters USING (model_name) JOIN of_classes USING (model_name), total"""


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the silhouette score of each row cluster of 'base' over all observations."""
    return evaluation.compute_cluster_silhouette(
        read_observations(spark, data_dir), load_catalog_model(spark, data_dir, "base")
    )


def column_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of variance explained by the row clusters of 'wide' for each column of the wide matrix."""
    rows = read_table(spark, data_dir, "wide_rows")
    model = load_catalog_model(spark, data_dir, "wide", WIDE_WIDTH)
    return columns.compute_column_relevance(rows, model)


COLUMN_RELEVANCE_SQL = f"""{sql.block_model_cte("wide", sql.WIDE_ROWS)}
SELECT col_index, col_cluster,
    CASE WHEN min(cell_value) < max(cell_value) THEN sum(pow(cell_value - overall, 2)) ELSE 0 END AS total_ss,
    CASE WHEN min(cell_value) < max(cell_value) THEN sum(pow(in_cluster - overall, 2)) ELSE 0 END AS between_ss,
    between_ss / nullif(total_ss, 0) AS relevance
FROM (
    SELECT *, avg(cell_value) OVER (PARTITION BY col_index) AS overall,
        avg(cell_value) OVER (PARTITION BY col_index, row_cluster) AS in_cluster
    FROM cells)
GROUP BY col_index, col_cluster"""


def cluster_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how observations and columns would move between clusters if 'rival' replaced 'base'."""
    models = load_catalog_models(spark, data_dir)
    return evaluation.compute_cluster_migration(
        read_observations(spark, data_dir), models["base"], models["rival"]
    )


MIGRATION_SQL = f"""{sql.block_models_cte("model_name IN ('base', 'rival')")},
members AS (
    SELECT 'row' AS axis, model_name, row_id AS id, row_cluster AS cluster FROM assigned
    UNION ALL SELECT 'column', model_name, col_index, col_cluster FROM cols)
SELECT axis, a.cluster AS from_cluster, b.cluster AS to_cluster, count(*) AS n_members,
    count(*) / sum(count(*)) OVER (PARTITION BY axis, a.cluster) AS member_share,
    row_number() OVER (PARTITION BY axis, a.cluster ORDER BY count(*) DESC, b.cluster) = 1 AS is_main
FROM members a JOIN members b USING (axis, id) WHERE a.model_name = 'base' AND b.model_name = 'rival'
GROUP BY axis, a.cluster, b.cluster"""


def weekly_cluster_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly cluster proportions and error of 'base' to detect model drift."""
    return evaluation.compute_weekly_drift(
        read_observations(spark, data_dir),
        load_catalog_model(spark, data_dir, "base"),
        "measured_at",
    )


WEEKLY_DRIFT_SQL = f"""{sql.block_model_cte("base")},
dated AS (SELECT *, date_trunc('week', measured_at)::DATE AS week_start FROM assigned WHERE measured_at IS NOT NULL),
weeks AS (
    SELECT week_start, row_cluster, count(row_id) AS n_rows,
        count(row_id) / sum(count(row_id)) OVER (PARTITION BY week_start) AS week_share, avg(sq_dist) AS mean_sq_dist
    FROM (SELECT DISTINCT week_start FROM dated) CROSS JOIN centres LEFT JOIN dated USING (week_start, row_cluster)
    GROUP BY week_start, row_cluster)
SELECT weeks.*, earlier.week_share AS previous_share
FROM weeks LEFT JOIN weeks earlier
    ON earlier.row_cluster = weeks.row_cluster AND earlier.week_start = weeks.week_start - 7"""
