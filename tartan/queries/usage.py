"""Queries on the sparse usage matrix, which is stored as a log of cell entries."""

from pyspark.sql import DataFrame, SparkSession

from tartan.models import BlockModel
from tartan.operators import sparse
from tartan.plans.scoring import store_sparse_rows
from tartan.queries import sql
from tartan.queries.tables import load_catalog_model, read_usage_log
from tartan.storage import resolve_output_folder


def _load_usage_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[sparse.SparseLog, BlockModel]:
    usage_log = read_usage_log(spark, data_dir)
    return usage_log, load_catalog_model(spark, data_dir, "sparse", usage_log.width)


def cells_to_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the usage log as dense rows. They are stored in sparse form, with a count of the dropped entries."""
    usage_log = read_usage_log(spark, data_dir)
    sparse_df = store_sparse_rows(
        usage_log, resolve_output_folder(spark, output, "usage-rows")
    )
    return sparse_df.select(
        "row_id", sparse.dense_features(usage_log.width).alias("features"), "n_entries"
    )


DENSE_USAGE_SQL = sql.USAGE_ROWS


def assign_sparse_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's cluster assignment and squared distance under the 'sparse' model."""
    return sparse.assign_sparse_rows(*_load_usage_and_model(spark, data_dir)).select(
        "row_id", "row_cluster", "sq_dist"
    )


USAGE_ASSIGNMENTS_SQL = f"{sql.block_model_cte('sparse', sql.USAGE_ROWS)} SELECT row_id, row_cluster, sq_dist FROM assigned"


def recommend_sparse_columns(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Recommend the top `count` unused columns for each row, ranked by block prototype."""
    return sparse.recommend_columns(*_load_usage_and_model(spark, data_dir), count)


RECOMMENDED_COLUMNS_SQL = f"""{sql.block_model_cte("sparse", sql.USAGE_ROWS)},
used AS (SELECT DISTINCT row_id, col_index FROM ({sql.USAGE_ENTRIES})),
users AS (SELECT col_index, count(*) AS n_users FROM used GROUP BY ALL)
SELECT row_id,
    row_number() OVER (PARTITION BY row_id ORDER BY prototype DESC, coalesce(n_users, 0) DESC, col_index)::INT AS place,
    col_id, prototype AS score
FROM cells JOIN blocks USING (row_cluster, col_cluster) JOIN sparse_columns USING (col_index)
    LEFT JOIN users USING (col_index) ANTI JOIN used USING (row_id, col_index)
QUALIFY place <= 5"""


def cluster_top_columns(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the columns whose mean usage in each row cluster most exceeds the global mean, to help label the cluster."""
    top_columns_df = sparse.cluster_top_columns(
        *_load_usage_and_model(spark, data_dir), count
    )
    return top_columns_df.select(
        "row_cluster", "place", "col_id", "col_name", "cluster_mean", "excess"
    )


TOP_COLUMNS_SQL = f"""{sql.block_model_cte("sparse", sql.USAGE_ROWS)},
overall AS (SELECT col_index, avg(cell_value) AS overall_mean FROM cells GROUP BY ALL),
means AS (SELECT row_cluster, col_index, avg(cell_value) AS cluster_mean FROM cells GROUP BY ALL)
SELECT row_cluster,
    row_number() OVER (PARTITION BY row_cluster ORDER BY round(cluster_mean - overall_mean, 9) DESC, col_index)::INT
        AS place,
    col_id, col_name, cluster_mean, cluster_mean - overall_mean AS excess
FROM means JOIN overall USING (col_index) JOIN sparse_columns USING (col_index)
QUALIFY place <= 10"""
