"""Column expressions that compare each row with a model's centres, batch by batch and without a shuffle.

Each expression reads the columns defined by the row layout (`features` by default) and returns a struct,
which is null for rows that are invalid for that layout. Both batch and streaming DataFrames are supported.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tartan.functions.batches import (
    DenseRows,
    Layout,
    Rows,
    rank_centres,
    iter_row_slices,
    sq_norms,
)

INT = pa.int32()
DOUBLE = pa.float64()
DOUBLES = pa.list_(pa.float64())


def _to_arrow(values: np.ndarray, arrow_type: pa.DataType) -> pa.Array:
    if values.ndim == 1:
        return pa.array(values, arrow_type)
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], values.ravel()
    )


def _apply_batch_udf(
    compute: Callable[[Rows], Sequence[np.ndarray]],
    fields: dict[str, pa.DataType],
    shape: tuple[int, int],
    layout: Layout = DenseRows,
    columns: Sequence[Column] = (),
    sliced: bool = True,
) -> Column:
    """Apply `compute` as an Arrow UDF for a model of the given `shape`. It must return one array per struct field."""
    struct, (n_centres, width) = pa.struct(fields), shape

    def compare_with_model(*batch: pa.Array) -> pa.Array:
        n_rows = len(batch[0])
        rows, valid_indices = layout.from_arrow(width, *batch)
        if not len(valid_indices):
            return pa.nulls(n_rows, struct)
        chunks = (
            iter_row_slices(len(rows), width, n_centres) if sliced else [slice(None)]
        )
        with np.errstate(over="ignore", invalid="ignore"):
            results = zip(*(compute(rows[chunk]) for chunk in chunks))
        arrays = [
            _to_arrow(np.concatenate(field_chunks), field.type)
            for field_chunks, field in zip(results, struct)
        ]
        struct_array = pa.StructArray.from_arrays(arrays, fields=list(struct))
        if len(valid_indices) == n_rows:
            return struct_array
        result_indices = np.full(n_rows, -1)
        result_indices[valid_indices] = np.arange(len(valid_indices))
        return struct_array.take(pa.array(result_indices, mask=result_indices < 0))

    udf = F.arrow_udf(compare_with_model, from_arrow_type(struct))
    return udf(*(columns or map(F.expr, layout.COLUMNS)))


def prevent_recomputation(column: Column) -> Column:
    """Wrap `column` for `withColumn` so that Catalyst does not inline it into downstream filters on its result.

    Filters on other columns are still pushed down to the scan.
    """
    return F.explode(F.array(column))


def nearest_centre(
    centres: np.ndarray,
    tolerance: float = 0.0,
    layout: Layout = DenseRows,
    columns: Sequence[Column] = (),
) -> Column:
    """Return struct(cluster, sq_dist) for the lowest-indexed centre within relative `tolerance` of the nearest."""

    def compute(rows):
        [clusters] = rank_centres(rows, centres, tolerance=tolerance)
        return clusters, sq_norms(rows.residuals(centres, clusters))

    return _apply_batch_udf(
        compute, {"cluster": INT, "sq_dist": DOUBLE}, centres.shape, layout, columns
    )


def nearest_two_centres(centres: np.ndarray, tolerance: float = 0.0) -> Column:
    """Return struct(cluster, sq_dist, second_cluster, second_sq_dist). With one centre, the last two are null."""
    if len(centres) == 1:
        return (
            nearest_centre(centres)
            .withField("second_cluster", F.lit(None).cast("int"))
            .withField("second_sq_dist", F.lit(None).cast("double"))
        )

    def compute(rows):
        first, second = rank_centres(rows, centres, 2, tolerance)
        return (
            first,
            sq_norms(rows.residuals(centres, first)),
            second,
            sq_norms(rows.residuals(centres, second)),
        )

    fields = {
        "cluster": INT,
        "sq_dist": DOUBLE,
        "second_cluster": INT,
        "second_sq_dist": DOUBLE,
    }
    return _apply_batch_udf(compute, fields, centres.shape)


def nearest_centre_and_worst_column(centres: np.ndarray) -> Column:
    """Return struct(cluster, sq_dist, worst_col); worst_col is the first column with the largest absolute residual."""

    def compute(rows):
        [clusters] = rank_centres(rows, centres)
        residuals = rows.residuals(centres, clusters)
        return clusters, sq_norms(residuals), np.abs(residuals).argmax(axis=1)

    return _apply_batch_udf(
        compute, {"cluster": INT, "sq_dist": DOUBLE, "worst_col": INT}, centres.shape
    )


def nearest_centre_and_target(
    centres: np.ndarray, targets: np.ndarray, centre_to_target: np.ndarray
) -> Column:
    """Return struct(cluster, sq_dist) with the nearest centre and the squared distance to that centre's target."""

    def compute(rows):
        [clusters] = rank_centres(rows, centres)
        return clusters, sq_norms(rows.residuals(targets, centre_to_target[clusters]))

    return _apply_batch_udf(compute, {"cluster": INT, "sq_dist": DOUBLE}, centres.shape)


def search_nearest_centre(
    centres: np.ndarray, search: Callable[[DenseRows], np.ndarray]
) -> Column:
    """Return struct(cluster, sq_dist) with the centre found by `search` and the exact squared distance to it.

    `search` receives whole batches rather than slices.
    """

    def compute(rows):
        clusters = search(rows)
        return clusters, sq_norms(rows.residuals(centres, clusters))

    return _apply_batch_udf(
        compute, {"cluster": INT, "sq_dist": DOUBLE}, centres.shape, sliced=False
    )


def centre_distances(centres: np.ndarray) -> Column:
    """Return struct(sq_dists) with the squared distance to every centre, in the order of `centres`."""

    def compute(rows):
        return [np.column_stack([sq_norms(rows.cells - centre) for centre in centres])]

    return _apply_batch_udf(compute, {"sq_dists": DOUBLES}, centres.shape)


def group_moments(col_groups: np.ndarray) -> Column:
    """Return struct(means, spreads) of the row's cells in each non-empty column group, in group order.

    A spread is the sum of squared deviations from the mean, and is exactly 0 when all cells are equal.
    """
    order = np.argsort(col_groups, kind="stable")
    _, starts, sizes = np.unique(
        col_groups[order], return_index=True, return_counts=True
    )

    def compute(rows):
        cells = rows.cells.take(order, axis=1)
        first_values = cells.take(starts, axis=1)
        cells -= first_values.repeat(sizes, axis=1)
        sums = np.add.reduceat(cells, starts, axis=1)
        sums_of_squares = np.add.reduceat(np.square(cells, out=cells), starts, axis=1)
        return first_values + sums / sizes, sums_of_squares - sums * sums / sizes

    return _apply_batch_udf(
        compute, {"means": DOUBLES, "spreads": DOUBLES}, (len(sizes), len(order))
    )
