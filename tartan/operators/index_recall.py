"""Measure the recall of a unit index against exhaustive search over all rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tartan.functions.distances import nearest_centre, search_nearest_centre
from tartan.models import UnitIndex
from tartan.operators.matrix import filter_complete_rows

# A unit is a near match if its squared distance is at most this multiple of the minimum.
NEAR_MATCH_RATIO = 1.25


def compute_index_recall(
    rows: DataFrame, index: UnitIndex, **group_columns: Column
) -> DataFrame:
    """Compute the index's recall on complete rows, overall or grouped by `group_columns`.

    Out of `n_rows`, `n_nearest` are assigned a true nearest unit and `n_near` a near match or better. `recall` is
    `n_nearest / n_rows`, and `excess_error` is the relative increase in total squared distance from using the index.
    Ratios with a zero denominator are null. Both searches run in one scan, and only aggregates are shuffled.
    """
    points = index.unit_map.points
    distances_df = filter_complete_rows(rows, index.unit_map.width).select(
        *(column.alias(name) for name, column in group_columns.items()),
        search_nearest_centre(points, index.search)["sq_dist"].alias("_found"),
        nearest_centre(points)["sq_dist"].alias("_least"),
    )
    n_rows = F.count("*")
    n_nearest = F.expr("count_if(_found <= _least)")
    return distances_df.groupBy(*group_columns).agg(
        n_rows.alias("n_rows"),
        n_nearest.alias("n_nearest"),
        F.expr(f"count_if(_found <= {NEAR_MATCH_RATIO} * _least)").alias("n_near"),
        F.try_divide(n_nearest, n_rows).alias("recall"),
        F.expr("try_divide(sum(_found - _least), sum(_least))").alias("excess_error"),
    )
