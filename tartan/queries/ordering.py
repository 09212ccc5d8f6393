"""Queries that reorder stored matrices to reveal their block structure."""

from pyspark.sql import DataFrame, SparkSession

from tartan.operators import ordering
from tartan.plans.scoring import store_reorganized
from tartan.queries import sql
from tartan.queries.tables import (
    WIDE_WIDTH,
    WIDTH,
    read_observations,
    read_table,
    load_catalog_model,
)
from tartan.storage import resolve_output_folder


def reorder_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation's global and within-cluster position after sorting by its row cluster in 'base'."""
    return ordering.reorder_rows(
        read_observations(spark, data_dir), load_catalog_model(spark, data_dir, "base")
    ).rows


ROW_POSITIONS_SQL = f"""{sql.block_model_cte("base")}
SELECT row_id, row_cluster, row_number() OVER (ORDER BY row_cluster, row_id) - 1 AS row_pos,
    row_number() OVER (PARTITION BY row_cluster ORDER BY row_id) - 1 AS cluster_pos
FROM assigned"""


def reorder_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the wide matrix's columns by their cluster in 'wide', recording the order in the `features` metadata."""
    rows = read_table(spark, data_dir, "wide_rows")
    model = load_catalog_model(spark, data_dir, "wide", WIDE_WIDTH)
    return ordering.reorder_columns(rows, model)


REORDERED_COLUMNS_SQL = f"""{sql.block_model_cte("wide", sql.WIDE_ROWS)}
SELECT row_id, list(cell_value ORDER BY col_cluster, col_index) AS features FROM cells GROUP BY row_id"""


def reorganize_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the observations with both axes ordered by 'rival', and return each cell with its block and new position."""
    model = load_catalog_model(spark, data_dir, "rival")
    folder = resolve_output_folder(spark, output, "reorganized")
    return ordering.explode_reorganized_cells(
        store_reorganized(read_observations(spark, data_dir), WIDTH, model, folder),
        model,
    )


REORGANIZED_CELLS_SQL = f"""{sql.block_model_cte("rival")}
SELECT row_id, col_index, row_cluster, col_cluster, dense_rank() OVER (ORDER BY row_cluster, row_id) - 1 AS row_pos,
    col_pos, cell_value
FROM cells"""


def reordered_heatmap(
    spark: SparkSession, data_dir: str, n_bands: int = 200
) -> DataFrame:
    """Reorder the observations by 'base' and downsample them to `n_bands` row bands for plotting as a heatmap."""
    return ordering.build_reordered_heatmap(
        read_observations(spark, data_dir),
        load_catalog_model(spark, data_dir, "base"),
        n_bands,
    )


HEATMAP_SQL = f"""{sql.block_model_cte("base")},
bands AS (
    SELECT row_id, (200 * (row_number() OVER (ORDER BY row_cluster, row_id) - 1) // count(*) OVER ())::INT AS band
    FROM assigned)
SELECT band, col_pos, col_index, count(*) AS n_rows, {sql.zero_if_below("avg(cell_value)", 1e-12)} AS mean_value
FROM cells JOIN bands USING (row_id) GROUP BY ALL"""
