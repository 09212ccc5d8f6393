"""Build, validate and unpivot dense matrices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tartan.errors import TooFewRows
from tartan.frames import ObservedDataFrame
from tartan.functions.numbers import is_finite, parse_number
from tartan.functions.vectors import all_finite, is_complete


class RowFilterCounter:
    """Counts the rows that a filter keeps and drops during the first action, without an extra scan."""

    def __init__(self):
        self._observed: ObservedDataFrame | None = None

    def keep(self, df: DataFrame, condition: Column) -> DataFrame:
        """Filter `df` by `condition` and observe the kept and dropped row counts."""
        count_exprs = (
            "count_if(_usable) AS n_used",
            "count_if(NOT _usable) AS n_left_out",
        )
        self._observed = ObservedDataFrame(
            df.withColumn("_usable", condition), *count_exprs
        )
        return self._observed.rows.filter("_usable").drop("_usable")

    def counts(self) -> dict[str, int]:
        """Return `n_used` and `n_left_out`. Blocks until an action has run on the filtered DataFrame."""
        return self._observed.values()


def filter_complete_rows(rows: DataFrame, width: int) -> DataFrame:
    """Return the rows whose features are exactly `width` finite numbers."""
    return rows.filter(is_complete(F.col("features"), width))


def assemble_features(df: DataFrame, feature_columns: Sequence[str]) -> DataFrame:
    """Assemble `feature_columns` into a `features` array of doubles.

    Strings must be decimal numbers. If any value is missing or non-finite, `features` is null and
    `first_bad` names the first invalid column.
    """
    values = [
        (
            parse_number(df[name])
            if isinstance(df.schema[name].dataType, StringType)
            else df[name].cast("double")
        )
        for name in feature_columns
    ]
    features = F.col("features")
    first_invalid_column = F.coalesce(
        *(
            F.when(~is_finite(features[i]), name)
            for i, name in enumerate(feature_columns)
        )
    )
    return df.withColumn("features", F.array(*values)).withColumns(
        {
            "features": F.when(all_finite(features), features),
            "first_bad": first_invalid_column,
        }
    )


def infer_matrix_width(rows: DataFrame) -> int:
    """Return the most common length of `features`, the smallest on ties. Declaring the width avoids this scan."""
    width = rows.agg(F.mode(F.array_size("features"), deterministic=True)).first()[0]
    if not width:
        raise TooFewRows("the matrix has no rows to take the width from")
    return width


def profile_matrix(rows: DataFrame) -> DataFrame:
    """Return a one-row summary of the matrix's size, value range and counts of rows that are invalid for training.

    The matrix width is inferred as the most common row width, the smallest on ties.
    """
    width_stats_df = (
        rows.withColumns(
            {"width": F.array_size("features"), "finite": all_finite(F.col("features"))}
        )
        .groupBy("width")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("min(row_id) AS first_id"),
            F.expr("count_if(finite) AS n_finite"),
            F.expr("min(array_min(features)) FILTER (WHERE finite) AS low"),
            F.expr("max(array_max(features)) FILTER (WHERE finite) AS high"),
        )
    )
    summary_df = width_stats_df.selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows",
        "coalesce(sum(n_rows) FILTER (WHERE width IS NULL), 0) AS n_null",
        "min_by(width, first_id) FILTER (WHERE width IS NOT NULL) AS first_width",
        "max_by(struct(*), (n_rows, -width)) FILTER (WHERE width IS NOT NULL) AS common",
    )
    return summary_df.selectExpr(
        "n_rows",
        "first_width",
        "common.width AS common_width",
        "n_null",
        "n_rows - n_null - coalesce(common.n_rows, 0) AS n_ragged",
        "coalesce(common.n_rows - common.n_finite, 0) AS n_non_finite",
        "coalesce(common.n_finite, 0) AS n_valid",
        "common.low AS min_value",
        "common.high AS max_value",
    )


def explode_to_cells(rows: DataFrame, *keep_columns: str) -> DataFrame:
    """Explode `features` into one row per cell, with `keep_columns`, `col_index` and `cell_value`."""
    return rows.selectExpr(
        *keep_columns, "posexplode(features) AS (col_index, cell_value)"
    )
