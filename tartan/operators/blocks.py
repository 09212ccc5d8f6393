"""Compute block statistics and derive prototypes from them.

Block sums are additive across batches, so the prototype operators take sums rather than rows and
work the same on newly computed, persisted and streaming sums.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tartan.frames import broadcast_if_small
from tartan.functions.batches import DenseRows
from tartan.functions.block_totals import LOW_BITS, exact_sums, keyed_sums
from tartan.models import BlockModel
from tartan.operators.assignment import assign_cells
from tartan.operators.smoothing import cross_join_temperatures, smooth_over_grid

BLOCK_KEYS = ["row_cluster", "col_cluster"]
BLOCK_SUMS_SCHEMA = "row_cluster int, col_cluster int, n_cells bigint, cell_sum double"
EXACT_SUMS_SCHEMA = (
    "row_cluster int, col_cluster int, scale int, n_cells bigint, units decimal(38, 0)"
)
TASKS_PER_MERGE = 1000


def join_to_all_blocks(block_stats_df: DataFrame, model: BlockModel) -> DataFrame:
    """Left join all model blocks, with `prototype` and `n_cols`, to `block_stats_df` (at most one row per block)."""
    hinted_df = broadcast_if_small(
        block_stats_df, model.prototypes.size * len(block_stats_df.columns)
    )
    return model.blocks(block_stats_df.sparkSession).join(hinted_df, BLOCK_KEYS, "left")


def compute_block_sums(rows: DataFrame, model: BlockModel, *by: str) -> DataFrame:
    """Compute `n_cells` and `cell_sum` for each non-empty block, grouped by the scalar `by` columns."""
    schema = StructType(
        [*rows.select(*by).schema, *StructType.fromDDL(BLOCK_SUMS_SCHEMA)]
    )
    aggregate_partition = partial(keyed_sums, model.centres, model.col_clusters)
    partial_sums_df = rows.selectExpr(*by, *DenseRows.COLUMNS).mapInArrow(
        aggregate_partition, schema
    )
    return partial_sums_df.groupBy(*by, *BLOCK_KEYS).agg(
        F.expr("sum(n_cells) AS n_cells"), F.expr("sum(cell_sum) AS cell_sum")
    )


def compute_exact_block_sums(signed_rows: DataFrame, model: BlockModel) -> DataFrame:
    """Compute block sums without rounding error. Rows with a `sign` of -1 are subtracted instead of added.

    Cells are bucketed by magnitude. At its bucket's `scale`, each double is an integer number of `units` of
    2^scale that fits in 62 bits, so it can be summed with exact integer arithmetic.
    """
    schema = "row_cluster int, col_cluster int, scale int, n_cells bigint, high bigint, low bigint"
    aggregate_partition = partial(exact_sums, model.centres, model.col_clusters)
    partial_sums_df = signed_rows.selectExpr("sign", *DenseRows.COLUMNS).mapInArrow(
        aggregate_partition, schema
    )
    return partial_sums_df.groupBy(*BLOCK_KEYS, "scale").agg(
        F.expr("sum(n_cells) AS n_cells"),
        F.expr(f"sum(CAST(high AS decimal(19, 0)) * {1 << LOW_BITS} + low) AS units"),
    )


def round_exact_sums(exact_sums_df: DataFrame) -> DataFrame:
    """Convert `compute_exact_block_sums` output to the `compute_block_sums` schema, one row per block and scale."""
    return exact_sums_df.selectExpr(
        *BLOCK_KEYS, "n_cells", "double(units) * pow(2, scale) AS cell_sum"
    )


def merge_block_sums(sums_df: DataFrame, model: BlockModel) -> DataFrame:
    """Merge batch sums into `n_batches`, `n_cells`, `cell_sum` and the mean per block, all 0 for empty blocks."""
    merged_df = sums_df.groupBy(*BLOCK_KEYS).agg(
        F.expr("count_if(n_cells > 0) AS n_batches"),
        F.expr("sum(n_cells) AS n_cells"),
        F.expr("sum(cell_sum) AS cell_sum"),
    )
    return join_to_all_blocks(merged_df, model).selectExpr(
        *BLOCK_KEYS,
        "coalesce(n_batches, 0) AS n_batches",
        "coalesce(n_cells, 0) AS n_cells",
        "IF(n_cells > 0, cell_sum, 0D) AS cell_sum",
        "IF(n_cells > 0, cell_sum / n_cells, 0D) AS prototype",
    )


def compute_hard_prototypes(sums_df: DataFrame, model: BlockModel) -> DataFrame:
    """Compute `n_cells` and the mean for each block. Empty blocks fall back to the global mean."""
    return join_to_all_blocks(sums_df, model).selectExpr(
        *BLOCK_KEYS,
        "coalesce(n_cells, 0) AS n_cells",
        "coalesce(cell_sum / n_cells, sum(cell_sum) OVER () / sum(n_cells) OVER ()) AS prototype",
    )


def compute_smoothed_prototypes(
    sums_df: DataFrame, model: BlockModel, temperatures: Sequence[float], sign: int = -1
) -> DataFrame:
    """Compute the mean of all cells weighted by exp(sign * grid distance / T), per temperature and block.

    The mean is 0 if there are no cells. `weighted_sum` and `total_weight` are its numerator and denominator.
    With `sign` +1 they may overflow to infinity; `prototype` stays accurate.
    """
    axes = dict(zip(BLOCK_KEYS, model.prototypes.shape))
    smoothed_df = smooth_over_grid(
        sums_df.filter("n_cells > 0"), axes, ["cell_sum", "n_cells"], temperatures, sign
    )
    block_temperatures_df = cross_join_temperatures(
        model.blocks(sums_df.sparkSession), temperatures
    )
    smoothed_df = broadcast_if_small(
        smoothed_df.drop("temperature"), 6 * len(temperatures) * model.prototypes.size
    )
    return block_temperatures_df.join(
        smoothed_df, ["iteration", *BLOCK_KEYS], "left"
    ).selectExpr(
        "iteration",
        *BLOCK_KEYS,
        "temperature",
        "coalesce(cell_sum * scale, 0) AS weighted_sum",
        "coalesce(n_cells * scale, 0) AS total_weight",
        "coalesce(cell_sum / n_cells, 0) AS prototype",
    )


def compute_block_moments(rows: DataFrame, model: BlockModel) -> DataFrame:
    """Compute `n_cells`, `mean_value`, `std_value` (population), `min_value` and `max_value` per non-empty block."""
    return (
        assign_cells(rows, model)
        .groupBy(*BLOCK_KEYS)
        .agg(
            F.expr("count(*) AS n_cells"),
            F.expr("avg(cell_value) AS mean_value"),
            F.expr("stddev_pop(cell_value) AS std_value"),
            F.expr("min(cell_value) AS min_value"),
            F.expr("max(cell_value) AS max_value"),
        )
    )


def summarize_blocks(rows: DataFrame, model: BlockModel) -> DataFrame:
    """Return each block's size, moments and squared error relative to the model's prototype."""
    return join_to_all_blocks(compute_block_moments(rows, model), model).selectExpr(
        *BLOCK_KEYS,
        f"coalesce(sum(n_cells) OVER (PARTITION BY row_cluster), 0) DIV {model.width} AS n_rows",
        "n_cols",
        "mean_value",
        "std_value",
        "min_value",
        "max_value",
        "coalesce(n_cells * (pow(std_value, 2) + pow(mean_value - prototype, 2)), 0) AS squared_error",
    )


def estimate_block_quantiles(
    rows: DataFrame, model: BlockModel, quantiles: Mapping[str, float], k: int = 2000
) -> DataFrame:
    """Estimate the named quantiles of each non-empty block, along with its exact `n_cells`.

    Each estimate is an actual cell value from the block. Tasks build KLL sketches of size `k`, which are
    merged in a two-level tree aggregation, so no block is ever sorted or collected. At the default size,
    the rank error is below 0.15% with 99% confidence.
    """
    quantile_exprs = (
        f"kll_sketch_get_quantile_double(sketch, {quantile}D) AS `{name}`"
        for name, quantile in quantiles.items()
    )
    return (
        assign_cells(rows, model)
        .withColumn("bundle", F.expr(f"spark_partition_id() DIV {TASKS_PER_MERGE}"))
        .groupBy(*BLOCK_KEYS, "bundle")
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"kll_sketch_agg_double(cell_value, {k:d}) AS sketch"),
        )
        .groupBy(*BLOCK_KEYS)
        .agg(
            F.expr("sum(n) AS n_cells"),
            F.expr(f"kll_merge_agg_double(sketch, {k:d}) AS sketch"),
        )
        .selectExpr(*BLOCK_KEYS, "n_cells", *quantile_exprs)
    )
