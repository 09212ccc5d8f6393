"""Merge a map's units into a few interpretable segments, and assign rows to them.

The matrix is scanned twice and never shuffled: once for each unit's size and sum, and once to assign segments.
"""

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tartan.errors import InvalidSettings, TooFewRows
from tartan.frames import dataframe_from_columns, dataframe_from_rows
from tartan.functions.distances import nearest_centre_and_target
from tartan.functions.vectors import lookup
from tartan.models import Segmentation, UnitMap
from tartan.operators.assignment import with_match_columns
from tartan.operators.matrix import filter_complete_rows, infer_matrix_width
from tartan.sources.model_store import load_with_details, save_model
from tartan.storage import published, write_json
from tartan.training.passes import build_uncached_matrix
from tartan.training.ward import Merge, iter_ward_merges

log = logging.getLogger(__name__)

# A squared distance below this threshold is only rounding error in the segment's mean.
NEGLIGIBLE_DISTANCE = 1e-9
UNITS_SCHEMA = (
    "unit_id bigint, grid_row int, grid_col int, n_rows bigint, segment_id bigint"
)
SEGMENTS_SCHEMA = "segment_id bigint, n_units int, n_rows bigint, mean array<double>"
MERGES_SCHEMA = (
    "step int, segment_id bigint, absorbed_id bigint, n_rows bigint, cost double"
)


def fit_segments(
    df: DataFrame, unit_map: UnitMap, n_segments: int
) -> tuple[Segmentation, np.ndarray, list[Merge]]:
    """Cluster the non-empty units with Ward linkage. Also returns their sizes, and the merges by unit number."""
    if n_segments < 1:
        raise InvalidSettings(f"there must be a segment or more, not {n_segments}")
    totals = build_uncached_matrix(df).totals({0: unit_map.points}, tolerance=0.0)[0]
    if not totals.n_rows:
        raise TooFewRows(f"no row is {unit_map.width} finite numbers")
    nonempty_units = np.flatnonzero(totals.sizes)
    sizes = totals.sizes[nonempty_units]
    sums = totals.sums[nonempty_units]
    merges = list(iter_ward_merges(sizes, sums, n_segments))
    roots = np.arange(len(nonempty_units))
    for merge in reversed(merges):
        roots[merge.absorbed] = roots[merge.kept]
    segment_nos = np.unique(roots, return_inverse=True)[1]
    means = np.zeros((segment_nos.max() + 1, unit_map.width))
    np.add.at(means, segment_nos, sums)
    means /= np.bincount(segment_nos, sizes)[:, None]
    return (
        Segmentation(unit_map.part(nonempty_units), segment_nos, means),
        sizes,
        merges,
    )


def assign_segments(df: DataFrame, segmentation: Segmentation) -> DataFrame:
    """Return the complete rows with their nearest `unit_id`, its `segment_id`, and `sq_dist` to the segment's mean."""
    unit_map = segmentation.unit_map
    segment_nos = segmentation.segment_nos
    match = nearest_centre_and_target(unit_map.points, segmentation.means, segment_nos)
    lookups = {
        "unit_id": unit_map.unit_ids,
        "segment_id": segmentation.segment_ids[segment_nos],
    }
    matched_df = with_match_columns(
        filter_complete_rows(df, unit_map.width), match, "unit_no"
    )
    assigned_df = matched_df.withColumns(
        {name: lookup(ids, "bigint", "unit_no") for name, ids in lookups.items()}
    )
    return assigned_df.withColumn(
        "sq_dist", F.expr(f"IF(sq_dist < {NEGLIGIBLE_DISTANCE}, 0D, sq_dist)")
    ).drop("unit_no")


def assign_saved_segments(df: DataFrame, folder: str) -> DataFrame:
    """Run `assign_segments` on new rows, using only the output folder of `segment_map`."""
    return assign_segments(
        df, load_with_details(df.sparkSession, f"{folder}/model", Segmentation)[0]
    )


def segment_map(
    df: DataFrame,
    unit_map: UnitMap,
    output: str,
    n_segments: int = 10,
    width: int | None = None,
) -> DataFrame:
    """Group the map's units into `n_segments` (fewer if too few are non-empty), and return the written `rows` table.

    Writes `rows` (row_id, unit_id, segment_id, sq_dist), `units`, `segments`, `merges` (in order, each with its
    increase in squared error), `model` and `report.json` to `output`. They replace the previous run's outputs together.
    The map is rejected unless it matches `width`, which defaults to the most common row width. Invalid rows are
    excluded and counted.
    """
    spark = df.sparkSession
    unit_map.require_width(width or infer_matrix_width(df))
    with published(spark, output) as staging_dir:
        segmentation, sizes, merges = fit_segments(df, unit_map, n_segments)
        units = segmentation.unit_map
        segment_nos = segmentation.segment_nos
        segment_ids = segmentation.segment_ids
        segment_stats = (
            np.bincount(segment_nos),
            np.bincount(segment_nos, sizes).astype(np.int64),
            list(segmentation.means),
        )
        merge_rows = (
            (step, *units.unit_ids[pair], n_rows, cost)
            for step, (*pair, n_rows, cost) in enumerate(merges)
        )
        unit_columns = (
            units.unit_ids,
            units.grid_rows,
            units.grid_cols,
            sizes,
            segment_ids[segment_nos],
        )
        dataframe_from_columns(spark, UNITS_SCHEMA, *unit_columns).coalesce(
            1
        ).write.parquet(f"{staging_dir}/units")
        dataframe_from_columns(
            spark, SEGMENTS_SCHEMA, segment_ids, *segment_stats
        ).coalesce(1).write.parquet(f"{staging_dir}/segments")
        dataframe_from_rows(spark, MERGES_SCHEMA, merge_rows).coalesce(1).write.parquet(
            f"{staging_dir}/merges"
        )
        assigned_df = assign_segments(df, segmentation).select(
            "row_id", "unit_id", "segment_id", "sq_dist"
        )
        assigned_df.write.parquet(f"{staging_dir}/rows")

        n_used = int(sizes.sum())
        report = {
            "n_used": n_used,
            "n_left_out": df.count() - n_used,
            "n_units": len(sizes),
            "n_segments": len(segment_ids),
        }
        save_model(spark, f"{staging_dir}/model", segmentation, report)
        write_json(spark, f"{staging_dir}/report.json", report)
    log.info("%s: %s", output, report)
    return spark.read.schema(assigned_df.schema).parquet(f"{output}/rows")
