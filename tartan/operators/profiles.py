"""Compute summary statistics for each column within each row cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tartan.functions.distances import nearest_centre
from tartan.operators.assignment import with_match_columns
from tartan.operators.matrix import filter_complete_rows, explode_to_cells


def profile_clusters(rows: DataFrame, centres: np.ndarray) -> DataFrame:
    """Compute `n_cells`, `mean_value`, `spread`, `min_value` and `max_value` per non-empty row cluster and column.

    `spread` is the sum of squared deviations from the mean.
    """
    assigned_df = with_match_columns(
        filter_complete_rows(rows, centres.shape[1]), nearest_centre(centres)
    )
    return (
        explode_to_cells(assigned_df, "row_cluster")
        .groupBy("row_cluster", "col_index")
        .agg(
            F.expr("count(*) AS n_cells"),
            F.expr("avg(cell_value) AS mean_value"),
            F.expr("var_pop(cell_value) * count(*) AS spread"),
            F.expr("min(cell_value) AS min_value"),
            F.expr("max(cell_value) AS max_value"),
        )
    )
