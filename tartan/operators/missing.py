"""Impute missing cells from their block prototypes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tartan.functions.batches import IncompleteRows
from tartan.functions.vectors import is_incomplete, lookup
from tartan.models import BlockModel
from tartan.operators.assignment import score_rows


def impute_incomplete_rows(rows: DataFrame, model: BlockModel) -> DataFrame:
    """Impute and return the rows with missing (null or NaN) cells; `filter_complete_rows` gives the rest of the matrix.

    Each row is assigned to a cluster using its observed cells, which are unchanged. Missing cells are filled
    with their block's prototype, and `filled_columns` lists their indices.
    """
    incomplete_df = rows.filter(is_incomplete(F.col("features"), model.width))
    is_missing_expr = "features[col_index] IS NULL OR isnan(features[col_index])"
    return (
        score_rows(incomplete_df, model, layout=IncompleteRows)
        .withColumn("_centre", lookup(model.centres, "array<double>", "row_cluster"))
        .withColumns(
            {
                "filled_columns": F.expr(
                    f"filter(sequence(0, {model.width - 1}), col_index -> {is_missing_expr})"
                ),
                "features": F.expr(
                    "zip_with(features, _centre, (cell, fill) -> nanvl(coalesce(cell, fill), fill))"
                ),
            }
        )
        .drop("_centre")
    )


def get_imputed_cells(imputed_df: DataFrame) -> DataFrame:
    """Return one row per cell imputed by `impute_incomplete_rows`, with its `fill_value`."""
    return imputed_df.selectExpr(
        "*", "explode(filled_columns) AS col_index"
    ).selectExpr(
        "row_id", "col_index", "row_cluster", "features[col_index] AS fill_value"
    )
