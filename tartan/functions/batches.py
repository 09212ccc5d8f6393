"""Per-batch operations that assign each row to its nearest centre and aggregate rows by centre.

Spark has no compiled vector product, and its array lambdas are interpreted element by element. This
inner loop therefore runs in NumPy over Arrow batches, in three layouts that share one interface.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Temporary arrays of about a megabyte fit in the CPU cache.
VALUES_PER_SLICE = 1 << 17
# However many centres there are, a slice keeps enough rows for the matrix product to run at full speed.
MIN_SLICE_ROWS = 512
# Up to this many labels, multiplying by a one-hot matrix sums rows faster than `np.bincount`.
MAX_ONE_HOT_LABELS = 24
# Smoothing makes some prototypes mathematically equal, so training treats costs within this tolerance as tied.
TIE_TOLERANCE = 1e-9
# Screening uses single precision when there are at least this many centres and their values are below this magnitude.
SINGLE_PRECISION_CENTRES = 64
SINGLE_PRECISION_RANGE = 1e15
LARGE_FLOAT = 1e308


def iter_slices(count: int, values_per_item: int) -> Iterator[slice]:
    """Split `count` items into slices of about `VALUES_PER_SLICE` values."""
    step = max(1, VALUES_PER_SLICE // max(values_per_item, 1))
    return (slice(start, start + step) for start in range(0, count, step))


def iter_row_slices(
    n_rows: int, values_per_row: int, n_centres: int
) -> Iterator[slice]:
    """Split rows into slices sized for comparison with `n_centres` centres."""
    return iter_slices(
        n_rows, max(values_per_row, min(n_centres, VALUES_PER_SLICE // MIN_SLICE_ROWS))
    )


def sq_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each vector."""
    return np.einsum("ij,ij->i", vectors, vectors)


def one_hot(labels: np.ndarray, n_labels: int) -> np.ndarray:
    """Build a one-hot matrix with one row per label. Multiplying it by an array sums that array's rows by label."""
    indicators = np.zeros((n_labels, len(labels)))
    indicators[labels, np.arange(len(labels))] = 1.0
    return indicators


def sum_by_label(
    labels: np.ndarray, n_labels: int, *arrays: np.ndarray
) -> list[np.ndarray]:
    """Sum the rows of each array by label. All arrays must have the same shape."""
    if n_labels <= MAX_ONE_HOT_LABELS:
        indicators = one_hot(labels, n_labels)
        return [indicators @ array for array in arrays]
    width = arrays[0].shape[1]
    flat_indices = (labels[:, None] * width + np.arange(width)).ravel()
    return [
        np.bincount(flat_indices, array.ravel(), n_labels * width).reshape(
            n_labels, width
        )
        for array in arrays
    ]


def argmin_with_tolerance(costs: np.ndarray, tolerance: float) -> np.ndarray:
    """Return, for each row, the lowest index whose cost is within the relative `tolerance` of the minimum."""
    return (costs <= costs.min(axis=1, keepdims=True) * (1 + tolerance)).argmax(axis=1)


class DenseRows:
    """Rows of finite numbers, read from a `features` column."""

    COLUMNS = ("CAST(features AS array<double>) AS features",)

    def __init__(self, cells: np.ndarray):
        self.cells = cells
        self.values_per_row = cells.shape[1]

    @classmethod
    def from_arrow(
        cls, width: int, features: pa.Array
    ) -> tuple["DenseRows", np.ndarray]:
        """Return the valid rows and their indices in the batch."""
        valid_indices = np.flatnonzero(
            features.value_lengths().to_numpy(zero_copy_only=False) == width
        )
        if len(valid_indices) + features.null_count < len(features):
            features = features.take(valid_indices)
        cells = features.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
        if not np.isfinite(cells).all():
            is_valid = cls._usable(cells)
            cells = cells[is_valid]
            valid_indices = valid_indices[is_valid]
        return cls(cells), valid_indices

    @staticmethod
    def _usable(cells: np.ndarray) -> np.ndarray:
        return np.isfinite(cells).all(axis=1)

    def __len__(self) -> int:
        return len(self.cells)

    def __getitem__(self, key) -> "DenseRows":
        return type(self)(self.cells[key])

    def screen(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's squared norm, and its approximate squared distances to all centres minus that norm."""
        use_float32 = (
            len(centres) >= SINGLE_PRECISION_CENTRES
            and np.abs(centres).max() < SINGLE_PRECISION_RANGE
        )
        dtype = np.float32 if use_float32 else np.float64
        scores = self.cells.astype(dtype, copy=False) @ (-2 * centres.T).astype(
            dtype, copy=False
        )
        scores += sq_norms(centres).astype(dtype, copy=False)
        return sq_norms(self.cells), scores

    def residuals(self, centres: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Return each row minus the centre of its cluster."""
        assigned_centres = centres.take(clusters, axis=0)
        return np.subtract(self.cells, assigned_centres, out=assigned_centres)

    def totals(
        self, centres: np.ndarray, clusters: np.ndarray, sizes: np.ndarray
    ) -> list[np.ndarray]:
        """Return the cell count, sum and squared error from the centre for each cluster and column."""
        errors = self.residuals(centres, clusters)
        errors *= errors
        return [
            sizes.repeat(centres.shape[1], axis=1),
            *sum_by_label(clusters, len(centres), self.cells, errors),
        ]


class IncompleteRows(DenseRows):
    """Rows whose null and NaN cells are treated as missing and excluded from distances and totals."""

    def __init__(self, cells: np.ndarray):
        super().__init__(cells)
        self.present = ~np.isnan(cells)

    @property
    def filled(self) -> np.ndarray:
        """The cells with missing values replaced by zero."""
        return np.where(self.present, self.cells, 0.0)

    @staticmethod
    def _usable(cells: np.ndarray) -> np.ndarray:
        return np.isfinite(cells).any(axis=1) & ~np.isinf(cells).any(axis=1)

    def screen(self, centres):
        return (
            sq_norms(self.filled),
            self.filled @ (-2 * centres.T) + self.present @ np.square(centres).T,
        )

    def residuals(self, centres, clusters):
        return np.where(self.present, super().residuals(centres, clusters), 0.0)

    def totals(self, centres, clusters, sizes):
        errors = np.square(self.residuals(centres, clusters))
        return sum_by_label(clusters, len(centres), self.present, self.filled, errors)


class SparseRows:
    """Sparse rows, read from `col_indexes` and `amounts`. Omitted cells are implicit zeros and need no computation."""

    COLUMNS = ("col_indexes", "amounts")

    def __init__(self, lengths: np.ndarray, indexes: np.ndarray, values: np.ndarray):
        self.lengths = lengths
        self.indexes = indexes
        self.values = values
        self.owners = np.repeat(np.arange(len(lengths)), lengths)
        self.starts = np.cumsum(lengths) - lengths
        self.values_per_row = len(values) // max(len(lengths), 1) + 1

    @classmethod
    def from_arrow(
        cls, width: int, col_indexes: pa.Array, amounts: pa.Array
    ) -> tuple["SparseRows", np.ndarray]:
        """Return all rows and their indices in the batch. Every sparse row is treated as valid."""
        rows = cls(
            *(
                arr.to_numpy()
                for arr in (
                    amounts.value_lengths(),
                    col_indexes.flatten(),
                    amounts.flatten(),
                )
            )
        )
        return rows, np.arange(len(rows))

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, key) -> "SparseRows":
        lengths = self.lengths[key]
        if isinstance(key, slice) and len(lengths) == len(self):
            return self
        entries = np.repeat(
            self.starts[key] - (np.cumsum(lengths) - lengths), lengths
        ) + np.arange(lengths.sum())
        return SparseRows(lengths, self.indexes[entries], self.values[entries])

    def _row_sums(self, terms: np.ndarray) -> np.ndarray:
        return np.bincount(self.owners, terms, minlength=len(self))

    def screen(self, centres):
        products = np.column_stack(
            [
                self._row_sums(self.values * centre.take(self.indexes))
                for centre in centres
            ]
        )
        return self._row_sums(np.square(self.values)), sq_norms(centres) - 2 * products

    def residuals(self, centres, clusters):
        residuals = -centres.take(clusters, axis=0)
        residuals[self.owners, self.indexes] += self.values
        return residuals

    def totals(self, centres, clusters, sizes):
        flat_indices = clusters[self.owners] * centres.shape[1] + self.indexes
        entry_counts, sums, errors = (
            np.bincount(flat_indices, terms, minlength=centres.size).reshape(
                centres.shape
            )
            for terms in (
                None,
                self.values,
                np.square(self.values - centres.take(flat_indices)),
            )
        )
        return [
            sizes.repeat(centres.shape[1], axis=1),
            sums,
            errors + (sizes - entry_counts) * np.square(centres),
        ]


Rows = DenseRows | SparseRows
Layout = type[DenseRows] | type[SparseRows]


def _resolve_near_ties(
    rows: Rows, centres: np.ndarray, candidate_mask: np.ndarray, tolerance: float
) -> np.ndarray:
    """Select each row's nearest candidate centre using exact, element-wise distances."""
    row_indices, centre_indices = np.nonzero(candidate_mask)
    distances = np.full(candidate_mask.shape, np.inf)
    for chunk in iter_slices(len(row_indices), centres.shape[1]):
        exact_distances = sq_norms(
            rows[row_indices[chunk]].residuals(centres, centre_indices[chunk])
        )
        distances[row_indices[chunk], centre_indices[chunk]] = np.fmin(
            exact_distances, LARGE_FLOAT
        )
    return argmin_with_tolerance(distances, tolerance)


def rank_centres(
    rows: Rows, centres: np.ndarray, count: int = 1, tolerance: float = 0.0
) -> list[np.ndarray]:
    """Return each row's `count` nearest centres, nearest first, breaking ties by lowest index.

    A single matrix product screens all centres. This loses precision, so exact distances are computed for rows
    whose best score does not lead by more than its error bound. A row's result never depends on the rest of its batch.
    """
    norms, scores = rows.screen(centres)
    finfo = np.finfo(scores.dtype)
    width = centres.shape[1]
    row_indices, ranking = np.arange(len(rows)), []
    for _ in range(count):
        nearest = scores.argmin(axis=1)
        min_scores = scores[row_indices, nearest]
        distance = np.abs(norms + min_scores)
        threshold = (
            min_scores
            + tolerance * distance
            + 4 * (width + 4) * (finfo.eps * (norms + distance) + finfo.tiny)
        )
        scores[row_indices, nearest] = np.inf
        near_ties = np.flatnonzero(
            ~(scores[row_indices, scores.argmin(axis=1)] > threshold)
        )
        if len(near_ties):
            scores[near_ties, nearest[near_ties]] = min_scores[near_ties]
            candidate_mask = ~(scores[near_ties] > threshold[near_ties, None])
            for already_ranked in ranking:
                candidate_mask[np.arange(len(near_ties)), already_ranked[near_ties]] = (
                    False
                )
            nearest[near_ties] = _resolve_near_ties(
                rows[near_ties], centres, candidate_mask, tolerance
            )
            scores[near_ties, nearest[near_ties]] = np.inf
        ranking.append(nearest)
    return ranking


def compute_cluster_totals(
    rows: Rows, centres: np.ndarray, tolerance: float = TIE_TOLERANCE
) -> np.ndarray:
    """Assign rows to centres and return each centre's row count, then its per-column count, sum and squared error."""
    if (
        isinstance(rows, IncompleteRows)
        and (is_complete := rows.present.all(axis=1)).any()
    ):
        return compute_cluster_totals(
            DenseRows(rows.cells[is_complete]), centres, tolerance
        ) + compute_cluster_totals(rows[~is_complete], centres, tolerance)
    n_centres, width = centres.shape
    totals = np.zeros((n_centres, 1 + 3 * width))
    for chunk in iter_row_slices(len(rows), rows.values_per_row, n_centres):
        chunk_rows = rows[chunk]
        [clusters] = rank_centres(chunk_rows, centres, tolerance=tolerance)
        sizes = np.bincount(clusters, minlength=n_centres)[:, None]
        totals += np.concatenate(
            [sizes, *chunk_rows.totals(centres, clusters, sizes)], axis=1
        )
    return totals
