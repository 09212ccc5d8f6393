"""Co-clustering model with one prototype value per block and a cluster assignment for each column."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tartan.errors import InvalidModel, WidthMismatch
from tartan.frames import dataframe_from_columns
from tartan.models.limits import validate_block_model_size, to_prototype_array


class BlockModel:
    """Co-clustering model in which `prototypes[k, l]` represents the cells in row cluster k and column cluster l.

    Column c belongs to `col_clusters[c]`. Row assignments are not stored: each row is assigned to the
    nearest cluster centre, so the model applies to any matrix of the same width.
    """

    def __init__(self, prototypes, col_clusters):
        self.prototypes = to_prototype_array(prototypes)
        self.n_row_clusters, self.n_col_clusters = self.prototypes.shape
        self.width = len(col_clusters)
        validate_block_model_size(*self.prototypes.shape, self.width)
        clusters = np.asarray(col_clusters)
        if (
            clusters.dtype.kind not in "iu"
            or clusters.min() < 0
            or clusters.max() >= self.n_col_clusters
        ):
            raise InvalidModel(
                f"column clusters must be whole numbers from 0 to {self.n_col_clusters - 1}"
            )
        self.col_clusters = clusters.astype(np.int32)
        self.col_clusters.setflags(write=False)

    def __eq__(self, other) -> bool:
        return (
            isinstance(other, BlockModel)
            and np.array_equal(self.col_clusters, other.col_clusters)
            and np.array_equal(self.prototypes, other.prototypes)
        )

    def __repr__(self) -> str:
        return f"BlockModel({self.n_row_clusters} x {self.n_col_clusters} blocks, width {self.width})"

    @property
    def centres(self) -> np.ndarray:
        """The centre of each row cluster: its block prototypes expanded to one value per column."""
        return np.take(self.prototypes, self.col_clusters, axis=1)

    @property
    def column_order(self) -> np.ndarray:
        """Column indices sorted by cluster, preserving the original order within each cluster."""
        return np.argsort(self.col_clusters, kind="stable")

    @property
    def column_positions(self) -> np.ndarray:
        """Each column's position in `column_order`."""
        return np.argsort(self.column_order)

    @property
    def column_counts(self) -> np.ndarray:
        """The number of columns in each column cluster."""
        return np.bincount(self.col_clusters, minlength=self.n_col_clusters)

    def require_width(self, width: int) -> "BlockModel":
        """Return this model, or raise `WidthMismatch` if its width differs from `width`."""
        if width != self.width:
            raise WidthMismatch(
                f"the model has {self.width} columns but the matrix has {width}"
            )
        return self

    def blocks(self, spark: SparkSession) -> DataFrame:
        """Return one row per block, including empty blocks: row_cluster, col_cluster, prototype, n_cols."""
        row_clusters, col_clusters = np.indices(self.prototypes.shape).reshape(2, -1)
        schema = "row_cluster int, col_cluster int, prototype double, n_cols int"
        return dataframe_from_columns(
            spark,
            schema,
            row_clusters,
            col_clusters,
            self.prototypes.ravel(),
            self.column_counts[col_clusters],
        )

    def columns(self, spark: SparkSession) -> DataFrame:
        """Return one row per column: col_index, col_cluster and col_pos (its position after reordering)."""
        schema = "col_index int, col_cluster int, col_pos int"
        return dataframe_from_columns(
            spark,
            schema,
            np.arange(self.width),
            self.col_clusters,
            self.column_positions,
        )

    def to_dict(self) -> dict:
        """Return the constructor arguments as plain Python lists."""
        return {
            "prototypes": self.prototypes.tolist(),
            "col_clusters": self.col_clusters.tolist(),
        }
