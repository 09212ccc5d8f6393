"""Assign rows to a model's clusters. These are narrow transformations: no shuffle, and other columns pass through."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tartan.functions.batches import DenseRows, Layout
from tartan.functions.distances import (
    centre_distances,
    prevent_recomputation,
    nearest_centre,
    nearest_two_centres,
    search_nearest_centre,
)
from tartan.functions.vectors import lookup
from tartan.models import BlockModel, UnitIndex, UnitMap
from tartan.operators.matrix import filter_complete_rows, explode_to_cells


def with_match_columns(
    rows: DataFrame, match: Column, cluster_column: str = "row_cluster"
) -> DataFrame:
    """Flatten a nearest-centre struct into columns, replacing existing columns with the same names."""
    matched_df = rows.withColumn("_match", prevent_recomputation(match))
    aliases = {
        field: cluster_column if field == "cluster" else field
        for field in matched_df.schema["_match"].dataType.names
    }
    excluded_columns = ", ".join(
        ["_match", *(name for name in aliases.values() if name in matched_df.columns)]
    )
    return matched_df.selectExpr(
        f"* EXCEPT ({excluded_columns})",
        *(f"_match.{field} AS {name}" for field, name in aliases.items()),
    )


def score_rows(
    rows: DataFrame,
    model: BlockModel,
    tolerance: float = 0.0,
    layout: Layout = DenseRows,
) -> DataFrame:
    """Add `row_cluster` and `sq_dist` to every row; both are null for rows that are invalid for the layout.

    Each row is assigned to the cluster that minimizes the sum of squared differences between its cells and the block
    prototypes. Sums within the relative `tolerance` of the minimum are ties, broken by the lowest cluster index.
    """
    return with_match_columns(rows, nearest_centre(model.centres, tolerance, layout))


def assign_rows(
    rows: DataFrame, model: BlockModel, tolerance: float = 0.0
) -> DataFrame:
    """Filter to complete rows and score them with `score_rows`."""
    return score_rows(filter_complete_rows(rows, model.width), model, tolerance)


def assign_rows_with_second_best(
    rows: DataFrame, model: BlockModel, tolerance: float = 0.0
) -> DataFrame:
    """Assign rows as in `assign_rows`, adding `second_cluster` and `second_sq_dist` for the second-nearest cluster."""
    return with_match_columns(
        filter_complete_rows(rows, model.width),
        nearest_two_centres(model.centres, tolerance),
    )


def assign_rows_per_model(
    rows: DataFrame, models: Sequence[BlockModel], **extra_columns: Column
) -> DataFrame:
    """Score complete rows against every model in a single scan.

    Returns one row per complete row and model, with `model_no`, `row_cluster`, `sq_dist` and any `extra_columns`.
    """
    width = models[0].width
    matches = F.array(
        *(nearest_centre(model.require_width(width).centres) for model in models)
    )
    return (
        filter_complete_rows(rows, width)
        .withColumns({"_matches": matches, **extra_columns})
        .selectExpr("* EXCEPT (_matches)", "posexplode(_matches) AS (model_no, _match)")
        .selectExpr(
            "* EXCEPT (_match)", "_match.cluster AS row_cluster", "_match.sq_dist"
        )
    )


def assign_cells(rows: DataFrame, model: BlockModel, *keep_columns: str) -> DataFrame:
    """Return one row per cell with its block: `keep_columns`, row_cluster, col_index, cell_value and col_cluster."""
    cells_df = explode_to_cells(assign_rows(rows, model), *keep_columns, "row_cluster")
    return cells_df.withColumn(
        "col_cluster", lookup(model.col_clusters, "int", "col_index")
    )


def assign_units(
    rows: DataFrame, unit_map: UnitMap, tolerance: float = 0.0
) -> DataFrame:
    """Assign complete rows to their nearest unit, adding `unit_no`, `sq_dist`, `unit_id`, `grid_row` and `grid_col`."""
    return _with_unit_columns(
        rows, unit_map, nearest_centre(unit_map.points, tolerance)
    )


def assign_units_by_index(rows: DataFrame, index: UnitIndex) -> DataFrame:
    """Assign units as in `assign_units`, using approximate nearest-neighbour search for large maps.

    A few rows may get a unit that is not quite the nearest. `sq_dist` is always exact for the assigned unit.
    """
    return _with_unit_columns(
        rows, index.unit_map, search_nearest_centre(index.unit_map.points, index.search)
    )


def _with_unit_columns(rows: DataFrame, unit_map: UnitMap, match: Column) -> DataFrame:
    assigned_df = with_match_columns(
        filter_complete_rows(rows, unit_map.width), match, "unit_no"
    )
    return assigned_df.withColumns(
        {
            "unit_id": lookup(unit_map.unit_ids, "bigint", "unit_no"),
            "grid_row": lookup(unit_map.grid_rows, "int", "unit_no"),
            "grid_col": lookup(unit_map.grid_cols, "int", "unit_no"),
        }
    )


def _compute_centre_distances(
    rows: DataFrame, centres: np.ndarray, cluster_column: str
) -> DataFrame:
    distances_df = filter_complete_rows(rows, centres.shape[1]).withColumn(
        "_all", centre_distances(centres)
    )
    return distances_df.selectExpr(
        "* EXCEPT (_all)", f"posexplode(_all.sq_dists) AS ({cluster_column}, sq_dist)"
    )


def compute_row_cluster_distances(rows: DataFrame, model: BlockModel) -> DataFrame:
    """Return `sq_dist` for every pair of complete row and `row_cluster`."""
    return _compute_centre_distances(rows, model.centres, "row_cluster")


def compute_unit_distances(rows: DataFrame, unit_map: UnitMap) -> DataFrame:
    """Return `sq_dist` for every pair of complete row and `unit_id`."""
    distances_df = _compute_centre_distances(rows, unit_map.points, "unit_no")
    return distances_df.withColumn(
        "unit_id", lookup(unit_map.unit_ids, "bigint", "unit_no")
    )
