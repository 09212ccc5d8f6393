"""Queries that update prototypes from block sums, covering each kernel as well as persisted sums."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tartan.operators.blocks import (
    BLOCK_KEYS,
    compute_block_sums,
    compute_hard_prototypes,
    compute_smoothed_prototypes,
)
from tartan.plans.stored_sums import BatchBlockSums, IncrementalBlockSums
from tartan.queries import sql
from tartan.queries.tables import read_observations, read_table, load_catalog_model
from tartan.storage import resolve_output_folder
from tartan.training.settings import TOPOLOGICAL_SETTINGS


def update_blocks_topological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute neighbourhood-weighted block sums and prototypes for 'base' at each temperature in the schedule."""
    model = load_catalog_model(spark, data_dir, "base")
    return compute_smoothed_prototypes(
        compute_block_sums(read_observations(spark, data_dir), model),
        model,
        TOPOLOGICAL_SETTINGS.temperatures(),
    )


_GRID_DISTANCE_CTES = """
sums AS (SELECT row_cluster, col_cluster, count(*) AS n_cells, sum(cell_value) AS cell_sum FROM cells GROUP BY ALL),
gaps AS (
    SELECT b.row_cluster, b.col_cluster, n_cells, cell_sum,
        abs(b.row_cluster - s.row_cluster) + abs(b.col_cluster - s.col_cluster) AS gap
    FROM blocks b, sums s)"""
SMOOTHED_PROTOTYPES_SQL = f"""{sql.block_model_cte("base")}, {sql.TEMPERATURE_SCHEDULE_CTE}, {_GRID_DISTANCE_CTES}
SELECT iteration, row_cluster, col_cluster, temperature, sum(cell_sum * exp(-gap / temperature)) AS weighted_sum,
    sum(n_cells * exp(-gap / temperature)) AS total_weight, weighted_sum / total_weight AS prototype
FROM gaps, schedule GROUP BY iteration, row_cluster, col_cluster, temperature"""


def update_blocks_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prototypes for the 3x800 'chain' model, weighting distant blocks most; the raw weights would overflow."""
    model = load_catalog_model(spark, data_dir, "chain")
    block_sums = compute_block_sums(read_observations(spark, data_dir), model)
    return compute_smoothed_prototypes(block_sums, model, [1.0], sign=1).select(
        *BLOCK_KEYS, "prototype"
    )


FAR_WEIGHTED_PROTOTYPES_SQL = f"""{sql.block_model_cte("chain")}, {_GRID_DISTANCE_CTES}
SELECT row_cluster, col_cluster, sum(cell_sum * weight) / sum(n_cells * weight) AS prototype
FROM (SELECT *, exp(gap - max(gap) OVER (PARTITION BY row_cluster, col_cluster)) AS weight FROM gaps) GROUP BY ALL"""


def update_blocks_hard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted block means for 'base', falling back to the global mean for empty blocks."""
    model = load_catalog_model(spark, data_dir, "base")
    return compute_hard_prototypes(
        compute_block_sums(read_observations(spark, data_dir), model), model
    )


BLOCK_MEANS_SQL = f"""{sql.block_model_cte("base")}
SELECT row_cluster, col_cluster, count(cell_value) AS n_cells,
    coalesce(avg(cell_value), (SELECT avg(cell_value) FROM cells)) AS prototype
FROM blocks LEFT JOIN cells USING (row_cluster, col_cluster) GROUP BY row_cluster, col_cluster"""


def merge_block_sums(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist block sums for 'base' in daily batches, plus one batch for undated rows, then merge the stored batches."""
    daily_sums = BatchBlockSums(
        spark,
        resolve_output_folder(spark, output, "daily-sums"),
        load_catalog_model(spark, data_dir, "base"),
    )
    daily_sums.process(
        read_observations(spark, data_dir),
        F.expr("coalesce(string(to_date(measured_at)), 'undated')"),
    )
    return daily_sums.merged()


MERGED_BLOCK_SUMS_SQL = f"""{sql.block_model_cte("base")}
SELECT row_cluster, col_cluster,
    count(DISTINCT coalesce(measured_at::DATE::TEXT, 'undated')) FILTER (cell_value IS NOT NULL) AS n_batches,
    count(cell_value) AS n_cells, coalesce(sum(cell_value), 0) AS cell_sum, coalesce(avg(cell_value), 0) AS prototype
FROM blocks LEFT JOIN cells USING (row_cluster, col_cluster) GROUP BY ALL"""


def revise_block_sums(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist the observations and their block sums, then update both from each row's latest change feed message."""
    incremental_sums = IncrementalBlockSums(
        spark,
        resolve_output_folder(spark, output, "revised-sums"),
        load_catalog_model(spark, data_dir, "base"),
    )
    incremental_sums.load(read_observations(spark, data_dir))
    incremental_sums.apply(read_table(spark, data_dir, "row_arrivals"))
    return (
        incremental_sums.blocks(revision=0)
        .selectExpr(*BLOCK_KEYS, "n_cells AS old_n_cells")
        .join(incremental_sums.blocks(), BLOCK_KEYS)
    )


_ORIGINAL_AND_CURRENT_ROWS = f"""
    SELECT false AS is_current, row_id, features FROM ({sql.OBSERVATIONS})
    UNION ALL SELECT true, row_id, features FROM ({sql.CURRENT_ROWS})"""
REVISED_BLOCK_SUMS_SQL = f"""{sql.block_model_cte("base", _ORIGINAL_AND_CURRENT_ROWS, "is_current, row_id")}
SELECT row_cluster, col_cluster, count(*) FILTER (NOT is_current) AS old_n_cells,
    count(*) FILTER (is_current) AS n_cells, coalesce(sum(cell_value) FILTER (is_current), 0) AS cell_sum,
    coalesce(avg(cell_value) FILTER (is_current), 0) AS prototype
FROM blocks LEFT JOIN cells USING (row_cluster, col_cluster) GROUP BY ALL"""
