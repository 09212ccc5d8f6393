"""Queries that apply a saved block model to rows and columns."""

from pyspark.sql import DataFrame, SparkSession

from tartan.operators import assignment, columns, missing
from tartan.plans.scoring import store_assignments
from tartan.queries import sql
from tartan.queries.tables import (
    WIDE_WIDTH,
    WIDTH,
    read_observations,
    read_table,
    load_catalog_model,
)
from tartan.storage import resolve_output_folder, write_table


def row_block_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the squared distance from each observation to each row cluster of the 'base' model."""
    distances_df = assignment.compute_row_cluster_distances(
        read_observations(spark, data_dir), load_catalog_model(spark, data_dir, "base")
    )
    return distances_df.select("row_id", "row_cluster", "sq_dist")


ROW_BLOCK_DISTANCES_SQL = (
    f"{sql.block_model_cte('base')} SELECT row_id, row_cluster, sq_dist FROM distances"
)


def assign_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return each observation's two nearest row clusters in 'base', recording the skipped row count."""
    rows = read_observations(spark, data_dir)
    model = load_catalog_model(spark, data_dir, "base")
    return store_assignments(
        rows, WIDTH, model, resolve_output_folder(spark, output, "assignments")
    )


ROW_ASSIGNMENTS_SQL = f"""{sql.block_model_cte("base")}
SELECT row_id, best.row_cluster, best.sq_dist, other.row_cluster AS second_cluster, other.sq_dist AS second_sq_dist
FROM assigned best JOIN distances other USING (row_id) WHERE other.choice = 2"""


def column_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of assigning each column of the observations to each column cluster of 'base'."""
    return columns.compute_column_costs(
        read_observations(spark, data_dir), load_catalog_model(spark, data_dir, "base")
    )


_COLUMN_COSTS_SUBQUERY = """
    SELECT col_index, blocks.col_cluster, sum(pow(cell_value - prototype, 2)) AS sq_cost
    FROM cells JOIN blocks USING (row_cluster) GROUP BY ALL"""
COLUMN_COSTS_SQL = f"{sql.block_model_cte('base')} {_COLUMN_COSTS_SUBQUERY}"


def assign_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each column of the wide matrix to its lowest-cost column cluster in the 'wide' model."""
    rows = read_table(spark, data_dir, "wide_rows")
    model = load_catalog_model(spark, data_dir, "wide", WIDE_WIDTH)
    return columns.assign_columns(rows, model)


COLUMN_ASSIGNMENTS_SQL = f"""{sql.block_model_cte("wide", sql.WIDE_ROWS)},
tied AS (SELECT * FROM ({_COLUMN_COSTS_SUBQUERY}) QUALIFY sq_cost <= min(sq_cost) OVER (PARTITION BY col_index) * (1 + 1e-9))
SELECT col_index, cols.col_cluster AS old_cluster, min(tied.col_cluster) AS new_cluster,
    arg_min(sq_cost, tied.col_cluster) AS sq_cost
FROM tied JOIN cols USING (col_index) GROUP BY ALL"""


def compress_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each wide row to one mean per column cluster of 'wide', and report the reconstruction error."""
    rows = read_table(spark, data_dir, "wide_rows")
    model = load_catalog_model(spark, data_dir, "wide", WIDE_WIDTH)
    return columns.compress_rows(rows, model)


COMPRESSED_ROWS_SQL = f"""{sql.block_model_cte("wide", sql.WIDE_ROWS)}
SELECT row_id, col_cluster, {sql.zero_if_below("avg(cell_value)", 1e-9)} AS mean_value,
    {sql.zero_if_below("var_pop(cell_value) * count(*)", 1e-9)} AS lost
FROM cells GROUP BY ALL"""


def fill_missing_cells(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing observation values with 'base', write the imputed rows and return the imputed cells."""
    imputed_df = missing.impute_incomplete_rows(
        read_observations(spark, data_dir), load_catalog_model(spark, data_dir, "base")
    )
    return missing.get_imputed_cells(
        write_table(imputed_df, resolve_output_folder(spark, output, "completed-rows"))
    )


_ROWS_WITH_PRESENT_CELLS = """
    SELECT row_id, list_transform(features, lambda v: CASE WHEN NOT isnan(v) THEN v END) AS features
    FROM observations o
    WHERE len(o.features) = 40 AND len(list_filter(o.features, lambda v: isfinite(v))) > 0
        AND len(list_filter(o.features, lambda v: isinf(v))) = 0"""
FILLED_CELLS_SQL = f"""{sql.block_model_cte("base", _ROWS_WITH_PRESENT_CELLS)}
SELECT row_id, col_index, row_cluster, prototype AS fill_value
FROM cells JOIN blocks USING (row_cluster, col_cluster) WHERE cell_value IS NULL"""
