"""Reorder a matrix so that its blocks are contiguous, and number rows without a single-partition sort."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tartan.frames import cached
from tartan.functions.numbers import truncate_all
from tartan.functions.vectors import constant_array, lookup, permute
from tartan.models import BlockModel
from tartan.operators.assignment import assign_rows
from tartan.operators.matrix import filter_complete_rows, explode_to_cells
from tartan.operators.sampling import draw_key
from tartan.storage import checkpoint

# Part file numbers have five digits, so filename order matches row order up to this many partitions.
MAX_ORDERED_PARTITIONS = 100_000
PARTITION_OFFSET_BITS = 33
# Sampling this many keys balances range partition sizes to within about 10%.
SAMPLE_PER_RANGE = 100
MAX_SAMPLED_KEYS = 1_000_000


@dataclass(frozen=True)
class OrderedRows:
    """Numbered rows that are globally sorted, both within and across partitions."""

    rows: DataFrame
    n_rows: int


def sort_with_slot_ids(rows: DataFrame, *keys: str) -> DataFrame:
    """Sort by `keys`, which must uniquely identify rows, and add a monotonically increasing, non-consecutive `slot`.

    Range partitioning uses the full key, so large clusters are spread across tasks. Materialize the result
    before using its slot IDs, since recomputing the sort could change the partition boundaries.
    """
    exceeds_limit = (
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        > MAX_ORDERED_PARTITIONS
    )
    partitioned_df = (
        rows.repartitionByRange(MAX_ORDERED_PARTITIONS, *keys)
        if exceeds_limit
        else rows.repartitionByRange(*keys)
    )
    return partitioned_df.sortWithinPartitions(*keys).withColumn(
        "slot", F.monotonically_increasing_id()
    )


def slot_ids_to_positions(
    materialized_df: DataFrame, cluster: str | None = None
) -> OrderedRows:
    """Convert materialized slot IDs to a zero-based `row_pos`, plus `cluster_pos` if `cluster` is given.

    `cluster` must be the leading sort key. A slot ID is a partition ID followed by a 33-bit row offset. Only the
    row counts per (partition, cluster) are collected to the driver. Because the rows are sorted, the number of
    these groups is at most the partition count plus the cluster count.
    """
    materialized_df = materialized_df.withColumn(
        "_task", F.shiftright("slot", PARTITION_OFFSET_BITS).cast("int")
    )
    group_counts = np.array(
        materialized_df.groupBy("_task", cluster or F.lit(0).alias("cluster"))
        .count()
        .collect(),
        dtype=np.int64,
    )
    partition_ids, cluster_ids, sizes = group_counts.reshape(-1, 3).T

    def get_start_offset(group_ids: np.ndarray, group_column: str) -> Column:
        totals = np.bincount(group_ids, sizes, 1).astype(np.int64)
        return lookup(np.cumsum(totals) - totals, "bigint", group_column)

    numbered_df = materialized_df.withColumn(
        "row_pos",
        F.col("slot") % (1 << PARTITION_OFFSET_BITS)
        + get_start_offset(partition_ids, "_task"),
    )
    if cluster:
        numbered_df = numbered_df.withColumn(
            "cluster_pos", F.col("row_pos") - get_start_offset(cluster_ids, cluster)
        )
    return OrderedRows(numbered_df.drop("_task", "slot"), int(sizes.sum()))


def with_positions(
    rows: DataFrame, *order: str, cluster: str | None = None
) -> OrderedRows:
    """Sort by an optional `cluster` column and then by `order`, checkpoint the result, and number its rows."""
    keys = (cluster, *order) if cluster else order
    return slot_ids_to_positions(checkpoint(sort_with_slot_ids(rows, *keys)), cluster)


def reorder_rows(
    rows: DataFrame, model: BlockModel, tolerance: float = 0.0
) -> OrderedRows:
    """Return `row_id`, `row_cluster`, `row_pos` and `cluster_pos`, sorted by (row_cluster, row_id)."""
    # Cache these two columns so that the sort's range sampling does not score all rows a second time.
    with cached(
        assign_rows(rows, model, tolerance).select("row_id", "row_cluster")
    ) as assigned_df:
        return with_positions(assigned_df, "row_id", cluster="row_cluster")


def reorder_columns(rows: DataFrame, model: BlockModel) -> DataFrame:
    """Return the complete rows with `features` permuted so that each column cluster is contiguous.

    The `column_order` metadata of `features` lists the original index of every position.
    """
    order = model.column_order.tolist()
    reordered_df = filter_complete_rows(rows, model.width).withColumn(
        "features", permute(F.col("features"), order)
    )
    return reordered_df.withMetadata("features", {"column_order": order})


def _with_range_id(assigned_df: DataFrame, starts: Column, n_starts: int) -> DataFrame:
    """Add `_range` by binary search: the index of the last key in sorted `starts` that is <= (row_cluster, row_id)."""
    is_at_or_after_start = F.expr(
        "_next IS NOT NULL AND (_next.row_cluster, _next.row_id) <= (row_cluster, row_id)"
    )
    bucketed_df = assigned_df.withColumn("_range", F.lit(0))
    for bit in reversed(range(max(n_starts - 1, 0).bit_length())):
        probed_df = bucketed_df.withColumn(
            "_next", F.get(starts, F.col("_range") + (1 << bit))
        )
        bucketed_df = probed_df.withColumn(
            "_range",
            F.col("_range") + F.when(is_at_or_after_start, 1 << bit).otherwise(0),
        )
    return bucketed_df.drop("_next")


def _sort_by_cluster(rows: DataFrame, model: BlockModel, tolerance: float) -> DataFrame:
    """Assign rows and sort them by (row_cluster, row_id), scoring and shuffling each row only once.

    Spark's built-in sort would score all rows again to sample range boundaries. Instead, a bounded sample is
    scored and checkpointed first, used to compute the boundaries, then unioned with the remaining rows.
    The boundaries are stable across task retries.
    """
    n_ranges = min(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        MAX_ORDERED_PARTITIONS,
    )
    is_sampled = draw_key(0) < min(SAMPLE_PER_RANGE * n_ranges, MAX_SAMPLED_KEYS) / max(
        rows.count(), 1
    )
    sample_df, remaining_df = (
        assign_rows(rows.filter(condition), model, tolerance).select(
            "row_id", "row_cluster", "features"
        )
        for condition in (is_sampled, ~is_sampled)
    )
    sample_df = checkpoint(sample_df)
    keys_df = sample_df.selectExpr(
        "sort_array(collect_set((row_cluster, row_id))) AS keys"
    )
    boundaries_expr = f"transform(sequence(0L, {n_ranges - 1}), n -> get(keys, int(n * size(keys) DIV {n_ranges})))"
    starts = F.from_json(
        F.lit(keys_df.selectExpr(f"to_json({boundaries_expr})").first()[0]),
        keys_df.schema["keys"].dataType,
    )
    partitioned_df = _with_range_id(
        sample_df.union(remaining_df), starts, n_ranges
    ).repartitionById(n_ranges, "_range")
    return partitioned_df.sortWithinPartitions("row_cluster", "row_id").drop("_range")


def reorganize_with_slot_ids(
    rows: DataFrame, model: BlockModel, tolerance: float = 0.0, truncate: bool = False
) -> DataFrame:
    """Reorder rows and columns for storage, returning `row_id`, `row_cluster`, the permuted `features` and `slot`."""
    order = model.column_order.tolist()
    cells = permute(F.col("features"), order)
    features = (truncate_all(cells) if truncate else cells).alias(
        "features", metadata={"column_order": order}
    )
    slot = F.monotonically_increasing_id().alias("slot")
    return _sort_by_cluster(rows, model, tolerance).select(
        "row_id", "row_cluster", features, slot
    )


def reorganize_rows(
    rows: DataFrame, model: BlockModel, tolerance: float = 0.0, truncate: bool = False
) -> DataFrame:
    """Reorder rows and columns by cluster.

    Returns `row_id`, `row_cluster`, the permuted `features`, `row_pos` and `cluster_pos`, sorted by `row_pos`.
    """
    return slot_ids_to_positions(
        checkpoint(reorganize_with_slot_ids(rows, model, tolerance, truncate)),
        "row_cluster",
    ).rows


def explode_reorganized_cells(
    reorganized_df: DataFrame, model: BlockModel
) -> DataFrame:
    """Explode `reorganize_rows` output into one row per cell, with its original `col_index`, block and new position."""
    cells_df = explode_to_cells(
        reorganized_df, "row_id", "row_cluster", "row_pos"
    ).withColumnRenamed("col_index", "col_pos")
    return cells_df.withColumns(
        {
            "col_index": lookup(model.column_order, "int", "col_pos"),
            "col_cluster": lookup(np.sort(model.col_clusters), "int", "col_pos"),
        }
    ).select(
        "row_id",
        "col_index",
        "row_cluster",
        "col_cluster",
        "row_pos",
        "col_pos",
        "cell_value",
    )


def reorganize_lines(
    rows: DataFrame, model: BlockModel, truncate: bool = True, tolerance: float = 0.0
) -> OrderedRows:
    """Format the reordered matrix as CSV in `out_line`, with `row_id`, `row_cluster`, `row_pos` and `cluster_pos`."""
    reordered_df = assign_rows(rows, model, tolerance).withColumn(
        "cells", permute(F.col("features"), model.column_order)
    )
    cells = truncate_all(F.col("cells")) if truncate else F.col("cells")
    # Serializing to a JSON array and trimming the brackets builds a CSV line twice as fast as joining strings.
    lines_df = reordered_df.select(
        "row_id",
        "row_cluster",
        F.btrim(F.to_json(cells), F.lit("[]")).alias("out_line"),
    )
    return with_positions(lines_df, "row_id", cluster="row_cluster")


def _with_bands(assigned_df: DataFrame, starts: list[Row]) -> DataFrame:
    """Add each row's `band` by binary search over `starts`, the sorted (row_cluster, row_id, band) lower bounds."""
    boundaries = constant_array(
        [start.asDict() for start in starts],
        "struct<row_cluster: int, row_id: bigint, band: int>",
    )
    return _with_range_id(assigned_df, boundaries, len(starts)).withColumn(
        "band", F.get(boundaries, "_range")["band"]
    )


def build_reordered_heatmap(
    rows: DataFrame, model: BlockModel, n_bands: int
) -> DataFrame:
    """Downsample the reordered matrix to `n_bands` equal-sized bands of rows, with one mean per band and column.

    Only IDs are sorted, to find the band boundaries. A second scan then aggregates the cells by band
    without shuffling the full rows.
    """
    ordered = reorder_rows(rows, model)
    n_rows = max(ordered.n_rows, 1)
    boundaries_df = (
        ordered.rows.withColumn(
            "band", F.expr(f"CAST(row_pos * {n_bands:d} DIV {n_rows} AS int)")
        )
        .filter(f"row_pos = 0 OR band > (row_pos - 1) * {n_bands:d} DIV {n_rows}")
        .select("row_cluster", "row_id", "band")
    )
    banded_df = _with_bands(assign_rows(rows, model), sorted(boundaries_df.collect()))
    return (
        explode_to_cells(banded_df, "band")
        .groupBy("band", "col_index")
        .agg(F.expr("count(*) AS n_rows"), F.expr("avg(cell_value) AS mean"))
        .withColumn("col_pos", lookup(model.column_positions, "int", "col_index"))
        .selectExpr(
            "band",
            "col_pos",
            "col_index",
            "n_rows",
            "IF(abs(mean) < 1e-12, 0D, mean) AS mean_value",
        )
    )
