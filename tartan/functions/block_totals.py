"""Aggregate the cells of each batch by block, without exploding the matrix into one row per cell."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tartan.functions.batches import (
    DenseRows,
    rank_centres,
    iter_row_slices,
    iter_slices,
    sum_by_label,
)

# Binary exponents are bucketed in steps of this size, so each double is an integer below 2^62 times its bucket's unit.
SCALE_STEP = 8
MANTISSA_BITS = 53
LEAST_SCALE = -1074
N_SCALES = 2048
LOW_BITS = 31


def _assign_complete_rows(
    batch: pa.RecordBatch, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cells of the complete rows, their indices in the batch, and their cluster assignments."""
    rows, valid_indices = DenseRows.from_arrow(centres.shape[1], batch["features"])
    clusters = np.empty(len(rows), dtype=np.int64)
    with np.errstate(over="ignore", invalid="ignore"):
        for chunk in iter_row_slices(len(rows), rows.values_per_row, len(centres)):
            [clusters[chunk]] = rank_centres(rows[chunk], centres)
    return rows.cells, valid_indices, clusters


def keyed_sums(
    centres: np.ndarray, col_clusters: np.ndarray, batches: Iterable
) -> Iterator[pa.RecordBatch]:
    """Yield n_cells and cell_sum per batch, grouped by row_cluster, col_cluster and every column except `features`."""
    order = np.argsort(col_clusters, kind="stable")
    nonempty_col_clusters, starts, widths = np.unique(
        col_clusters[order], return_index=True, return_counts=True
    )
    for batch in batches:
        cells, valid_indices, clusters = _assign_complete_rows(batch, centres)
        if not len(valid_indices):
            continue
        keys, (_, first_indices, group_ids) = batch.drop_columns("features"), np.unique(
            clusters, True, True
        )
        for key in keys.columns:
            codes = key.dictionary_encode("encode").indices.to_numpy()[valid_indices]
            _, first_indices, group_ids = np.unique(
                group_ids * len(batch) + codes, True, True
            )
        with np.errstate(over="ignore", invalid="ignore"):
            sums = np.add.reduceat(
                sum_by_label(group_ids, len(first_indices), cells)[0][:, order],
                starts,
                axis=1,
            )
        key_indices = first_indices.repeat(len(nonempty_col_clusters))
        yield pa.record_batch(
            {
                **{
                    name: keys[name].take(valid_indices[key_indices])
                    for name in keys.schema.names
                },
                "row_cluster": clusters[key_indices].astype(np.int32),
                "col_cluster": np.tile(nonempty_col_clusters, len(first_indices)),
                "n_cells": np.outer(np.bincount(group_ids), widths).ravel(),
                "cell_sum": sums.ravel(),
            }
        )


def exact_sums(
    centres: np.ndarray, col_clusters: np.ndarray, batches: Iterable
) -> Iterator[pa.RecordBatch]:
    """Yield n_cells and exact partial sums per block and `scale`, weighting each row by its `sign`.

    Each sum is the integer `high` * 2^31 + `low`, in units of 2^`scale`.
    """
    shape = len(centres), int(col_clusters.max()) + 1, N_SCALES
    for batch in batches:
        cells, valid_indices, clusters = _assign_complete_rows(batch, centres)
        row_signs = batch["sign"].to_numpy().astype(np.int64)[valid_indices]
        for chunk in iter_slices(len(valid_indices), cells.shape[1]):
            exponents = np.frexp(cells[chunk])[1] - 1
            scales = np.maximum(
                exponents // SCALE_STEP * SCALE_STEP - MANTISSA_BITS, LEAST_SCALE
            )
            flat_indices = (
                clusters[chunk, None] * shape[1] + col_clusters
            ) * N_SCALES + (scales - LEAST_SCALE)
            groups, signs = pa.array(
                flat_indices.ravel()
            ).dictionary_encode(), row_signs[chunk].repeat(cells.shape[1])
            mantissas = signs * np.ldexp(cells[chunk], -scales).astype(np.int64).ravel()
            totals = np.zeros((3, len(groups.dictionary)), dtype=np.int64)
            for total, terms in zip(
                totals, (signs, mantissas >> LOW_BITS, mantissas & (1 << LOW_BITS) - 1)
            ):
                np.add.at(total, groups.indices.to_numpy(), terms)
            *block, offsets = (
                index.astype(np.int32)
                for index in np.unravel_index(groups.dictionary.to_numpy(), shape)
            )
            names = "row_cluster", "col_cluster", "scale", "n_cells", "high", "low"
            yield pa.record_batch(
                dict(zip(names, (*block, offsets + LEAST_SCALE, *totals)))
            )
