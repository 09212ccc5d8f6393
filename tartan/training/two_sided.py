"""Distributed double k-means for sparse matrices with too many rows and columns for either axis to fit in a task.

Row and column labels stay in DataFrames, and only the block means are collected to the driver. Each row and column is
hash-partitioned to a *home* shard, where it has a local index. Cells are shuffled once, to their row's shard, and
packed into arrays of local indexes. Each column's label is sent to the shards that contain the column, and they send
back partial sums, in one packed message per pair of shards. Iterations therefore never read the original keys, and
Spark never processes individual cells. Missing cells are implicit zeros and require no computation.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import ArrayType

from tartan.errors import InvalidSettings, TooFewRows
from tartan.frames import cached
from tartan.functions.batches import (
    TIE_TOLERANCE,
    SparseRows,
    rank_centres,
    iter_row_slices,
)
from tartan.functions.packed import (
    concat_packed_field,
    map_packed,
    to_packed_batches,
    extend_schema,
)
from tartan.models.limits import validate_model_size
from tartan.session import session_settings
from tartan.storage import scratch_folder, stage, generate_unique_name
from tartan.training.seeding import init_kmeans_plus_plus
from tartan.training.settings import DEFAULT_SEED

log = logging.getLogger(__name__)

# Initialisation uses this many sampled rows, and this many of the columns with the largest sums of squares.
START_ROWS, START_COLUMNS = 2000, 1000
# Approximate maximum cells per shard and shards per task. A task processes its shards one at a time.
SHARD_CELLS, TASK_SHARDS = 2_000_000, 8
# Packed records are megabytes each, so limit how many Spark puts in an Arrow batch.
SHARD_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}
# Cell records are small. This value disables Spark's per-record batch size check, which costs more than the write.
CELL_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
SPARSE_SCHEMA = "lengths binary, indexes binary, amounts binary"
# Each member (row or column) is counted once, in the first block it contributes to.
TOTALS_ARROW_TYPE = pa.struct(
    {
        "cluster": pa.int64(),
        "other": pa.int64(),
        "amount": pa.float64(),
        "n_members": pa.int64(),
        "n_moved": pa.int64(),
    }
)


@dataclass(frozen=True)
class AxisClustering:
    """The clustering of one axis: `labels` maps the key column `name` to a cluster, and `sizes` holds cluster sizes."""

    name: str
    labels: DataFrame
    sizes: np.ndarray


@dataclass(frozen=True)
class TwoSidedFit:
    """Row and column clusterings, block `means` (the global mean for empty blocks), and sums of squared errors.

    `errors` is measured against the block means after each iteration, and `total_error` against the global mean.
    """

    rows: AxisClustering
    columns: AxisClustering
    means: np.ndarray
    errors: list[float]
    total_error: float


@dataclass(frozen=True)
class _PackedAxis:
    """Training state of one axis. `labels` has one record per shard, with `clusters` ordered by local index."""

    name: str
    labels: DataFrame
    sizes: np.ndarray


def _store(df: DataFrame, scratch_dir: str) -> DataFrame:
    path = f"{scratch_dir}/{generate_unique_name()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _factorize(keys: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `keys`, returning the codes and the index of each distinct key's first occurrence."""
    encodable_keys = (
        pa.array(map(repr, keys.to_pylist())) if pa.types.is_nested(keys.type) else keys
    )
    codes = encodable_keys.dictionary_encode().indices.to_numpy()
    return codes, np.flatnonzero(np.diff(np.maximum.accumulate(codes), prepend=-1))


def _sums(
    members: np.ndarray, clusters: np.ndarray, amounts: np.ndarray, n_clusters: int
) -> tuple[np.ndarray, ...]:
    """Sum `amounts` by member and cluster, returning one sparse row per member as (lengths, indexes, amounts)."""
    keys = members.astype(np.int64) * n_clusters + clusters
    if keys.max() < 4 * len(keys):
        distinct_keys = np.flatnonzero(np.bincount(keys))
        sums = np.bincount(keys, amounts)[distinct_keys]
    else:
        distinct_keys, codes = np.unique(keys, return_inverse=True)
        sums = np.bincount(codes, amounts)
    return np.bincount(distinct_keys // n_clusters), distinct_keys % n_clusters, sums


def _iter_shard_slices(
    shards: np.ndarray, n_cols: np.ndarray
) -> Iterator[tuple[int, slice]]:
    """Iterate over (shard, column slice) pairs, given the number of columns in each shard."""
    stops = np.cumsum(n_cols).tolist()
    return zip(shards.tolist(), map(slice, [0, *stops], stops))


def _pack_shards(cells: DataFrame, n_shards: int) -> DataFrame:
    """Build one record per shard: its `rows`, its `cols` sorted by home shard, and its cells in column-major order."""
    key_types = {
        f"{name}s": ArrayType(cells.schema[name].dataType) for name in ("row", "col")
    }
    schema = extend_schema(
        f"shard int, homes binary, n_cols binary, {SPARSE_SCHEMA}, squares array<double>",
        **key_types,
    )

    def pack_shard(table: pa.Table) -> tuple:
        row_keys, col_keys = (table[name].combine_chunks() for name in ("row", "col"))
        (rows, first_rows), (cols, first_cols) = _factorize(row_keys), _factorize(
            col_keys
        )
        home_shards = table["home"].to_numpy()[first_cols]
        values = table["value"].to_numpy()
        col_order = np.argsort(home_shards, kind="stable")
        cols = np.argsort(col_order)[cols]
        cell_order = np.sort(cols << 32 | np.arange(len(cols))) & 0xFFFFFFFF
        sparse_fields = np.bincount(cols), rows[cell_order], values[cell_order]
        member_fields = (
            np.bincount(cols, values * values),
            row_keys.take(first_rows),
            col_keys.take(first_cols[col_order]),
        )
        return (
            table["shard"][0].as_py(),
            *np.unique(home_shards, return_counts=True),
            *sparse_fields,
            *member_fields,
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield from to_packed_batches(
                [pack_shard(pa.Table.from_batches(batches))], schema
            )

    row_shard, col_shard = (
        F.pmod(F.xxhash64(name), F.lit(n_shards)).cast("int") for name in ("row", "col")
    )
    partitioned_df = cells.withColumn("shard", row_shard).repartitionById(
        n_shards, "shard"
    )
    return partitioned_df.withColumn("home", col_shard).mapInArrow(
        pack_partition, schema
    )


class _ShardedCells:
    """Training steps over materialised shards whose cells are cached in `n_tasks` partitions."""

    def __init__(
        self, shards_df: DataFrame, cells: DataFrame, n_tasks: int, scratch_dir: str
    ):
        self._shards = shards_df
        self._cells = cells
        self._n_tasks = n_tasks
        self._folder = scratch_dir
        self._homes = _store(self._columns_at_home(), scratch_dir)

    def start(
        self, cells: DataFrame, n_row_clusters: int, n_col_clusters: int, seed: int
    ) -> tuple[_PackedAxis, np.ndarray]:
        """Initialise all row labels and the block means by running k-means on a sampled submatrix."""
        col_weights_df = self._homes.selectExpr(
            "shard", "posexplode(arrays_zip(cols, squares)) AS (at_home, one)"
        )
        col_weights_df = col_weights_df.selectExpr(
            "shard", "at_home", "one.cols AS col", "float(one.squares) AS weight"
        )
        top_cols_df = self._first(
            col_weights_df, START_COLUMNS, F.desc("weight"), "col"
        ).withColumnRenamed("place", "cluster")
        row_keys_df = self._shards.select(F.explode("rows").alias("row"))
        sampled_rows_df = self._first(
            row_keys_df, START_ROWS, F.xxhash64(F.lit(seed), "row"), "row"
        )
        submatrix_df = cells.join(F.broadcast(sampled_rows_df), "row").join(
            F.broadcast(top_cols_df), "col"
        )
        rows, columns, values = (
            column.to_numpy()
            for column in submatrix_df.select("place", "cluster", "value").toArrow()
        )
        # The last column stays zero, as a placeholder for all columns outside the top START_COLUMNS.
        points = np.zeros((rows.max(initial=0) + 1, START_COLUMNS + 1))
        points[rows, columns] = values

        rng = np.random.default_rng(seed % 2**64)
        row_totals = init_kmeans_plus_plus(points, n_row_clusters, rng)
        sqrt_sizes = np.sqrt(np.maximum(row_totals.sizes, 1))
        means = (
            init_kmeans_plus_plus(
                row_totals.means.T * sqrt_sizes, n_col_clusters, rng
            ).means
            / sqrt_sizes
        ).T
        home_shards, local_indexes, ranks = (
            column.to_numpy()
            for column in top_cols_df.select("shard", "at_home", "cluster").toArrow()
        )

        def label_columns(shard, n_members):
            clusters = np.full(n_members, START_COLUMNS)
            clusters[local_indexes[home_shards == shard]] = ranks[home_shards == shard]
            yield shard, clusters

        labels_df = map_packed(
            self._homes.select("shard", F.size("squares")),
            label_columns,
            "shard int, clusters binary",
        )
        return (
            self.move(
                None,
                _PackedAxis("col", labels_df, np.ones(START_COLUMNS + 1)),
                row_totals.means,
            )[0],
            means,
        )

    def profiles(self, axis_name: str, other_axis: _PackedAxis) -> DataFrame:
        """Sum each member's cells by cluster of `other_axis`, returning one record of sparse rows per shard."""
        width = len(other_axis.sizes)

        def send_labels(home_shard, target_shards, n_cols, local_indexes, clusters):
            return (
                (target, home_shard, clusters[local_indexes[col_slice]])
                for target, col_slice in _iter_shard_slices(target_shards, n_cols)
            )

        def sum_rows(shard, home_shards, n_cols, lengths, rows, values, messages):
            yield shard, *_sums(
                rows,
                np.repeat(concat_packed_field(messages, "clusters"), lengths),
                values,
                width,
            )

        def send_partial_sums(
            shard, home_shards, n_cols, lengths, rows, values, clusters
        ):
            lengths, indexes, sums = _sums(
                np.repeat(np.arange(len(lengths)), lengths),
                clusters[rows],
                values,
                width,
            )
            offsets = np.concatenate([[0], np.cumsum(lengths)])
            for home_shard, col_slice in _iter_shard_slices(home_shards, n_cols):
                entry_slice = slice(offsets[col_slice.start], offsets[col_slice.stop])
                yield home_shard, shard, lengths[col_slice], indexes[entry_slice], sums[
                    entry_slice
                ]

        def sum_columns(home_shard, messages, local_indexes):
            lengths, indexes, sums = (
                concat_packed_field(messages, field)
                for field in ("lengths", "indexes", "amounts")
            )
            yield home_shard, *_sums(
                np.repeat(local_indexes, lengths), indexes, sums, width
            )

        if axis_name == "row":
            routing_df = self._beside(
                self._dealt(self._homes.drop("squares", "cols")),
                self._dealt(other_axis.labels),
            )
            labels_df = self._gathered(
                map_packed(
                    routing_df, send_labels, "shard int, sender int, clusters binary"
                )
            )
            return map_packed(
                self._beside(self._cells, labels_df),
                sum_rows,
                f"shard int, {SPARSE_SCHEMA}",
            )
        labelled_df = self._beside(self._cells, self._dealt(other_axis.labels))
        partial_sums_df = self._gathered(
            map_packed(
                labelled_df,
                send_partial_sums,
                f"shard int, sender int, {SPARSE_SCHEMA}",
            )
        )
        # Both sides can be as large as the cell data, and only a sort-merge join can spill to disk.
        joined_df = partial_sums_df.join(
            self._dealt(self._homes.select("shard", "places")).hint("merge"), "shard"
        )
        return map_packed(joined_df, sum_columns, f"shard int, {SPARSE_SCHEMA}")

    def move(
        self, axis: _PackedAxis | None, other_axis: _PackedAxis, means: np.ndarray
    ) -> tuple[_PackedAxis, np.ndarray, float]:
        """Assign each member to its nearest cluster. Return the updated axis, block sums and fraction reassigned.

        `means` has one row per cluster of this axis. Up to an additive constant, a member's squared error in cluster k
        is the squared distance between `profile / sqrt(other_axis.sizes)` and `means[k] * sqrt(other_axis.sizes)`.
        """
        axis_name = "row" if other_axis.name == "col" else "col"
        sqrt_sizes = np.sqrt(other_axis.sizes)
        centres, (n_centres, width) = means * sqrt_sizes, means.shape

        def assign_clusters(shard, lengths, indexes, amounts, prev_clusters=-1):
            members = SparseRows(lengths, indexes, amounts / sqrt_sizes[indexes])
            chunks = (
                members[row_slice]
                for row_slice in iter_row_slices(len(members), width, n_centres)
            )
            clusters = np.concatenate(
                [
                    rank_centres(chunk, centres, tolerance=TIE_TOLERANCE)[0]
                    for chunk in chunks
                ]
            )
            blocks = clusters[members.owners] * width + indexes
            nonempty_blocks = np.flatnonzero(np.bincount(blocks))
            first_blocks = blocks[members.starts]
            bincount_args = (
                (blocks, amounts),
                (first_blocks, None),
                (first_blocks[clusters != prev_clusters], None),
            )
            totals = *np.divmod(nonempty_blocks, width), *(
                np.bincount(*args, centres.size)[nonempty_blocks]
                for args in bincount_args
            )
            yield shard, clusters, pa.StructArray.from_arrays(
                list(map(pa.array, totals)), TOTALS_ARROW_TYPE.names
            )

        profiles_df = self.profiles(axis_name, other_axis)
        if axis is not None:
            profiles_df = self._beside(
                self._dealt(profiles_df), self._dealt(axis.labels)
            )
        schema = extend_schema(
            "shard int, clusters binary",
            totals=ArrayType(from_arrow_type(TOTALS_ARROW_TYPE)),
        )
        assigned_df = _store(
            map_packed(profiles_df, assign_clusters, schema), self._folder
        )
        totals_df = (
            assigned_df.select(F.inline("totals"))
            .groupBy("cluster", "other")
            .sum("amount", "n_members", "n_moved")
        )
        clusters, other_clusters, amounts, n_members, n_moved = (
            column.to_numpy() for column in totals_df.toArrow()
        )
        sums = np.zeros(means.shape)
        sizes = np.bincount(clusters, n_members, len(means)).astype(np.int64)
        sums[clusters, other_clusters] = amounts
        return (
            _PackedAxis(axis_name, assigned_df.drop("totals"), sizes),
            sums,
            n_moved.sum() / sizes.sum(),
        )

    def unpacked(self, axis: _PackedAxis) -> AxisClustering:
        """Unpack the axis's labels into a staged DataFrame with one row per member."""
        keys_df = (self._shards if axis.name == "row" else self._homes).selectExpr(
            "shard", f"{axis.name}s AS keys"
        )
        schema = extend_schema(
            "clusters array<int>", keys=keys_df.schema["keys"].dataType
        )
        labelled_df = self._beside(self._dealt(keys_df), self._dealt(axis.labels))
        arrays_df = map_packed(
            labelled_df, lambda shard, keys, clusters: [(clusters, keys)], schema
        )
        labels_df = arrays_df.select(F.inline(F.arrays_zip("keys", "clusters"))).toDF(
            axis.name, "cluster"
        )
        return AxisClustering(axis.name, stage(labels_df, "labels"), axis.sizes)

    def _columns_at_home(self) -> DataFrame:
        """Build the column routing table, with one record per home shard.

        A record holds the shard's column keys (`cols`), their sums of squares (`squares`), the shards that
        reference them (`users`), and the local indexes of the columns that each of those references (`places`).
        """
        keys_type = self._shards.schema["cols"].dataType

        def send_columns(shard, home_shards, n_cols, squares, cols):
            return (
                (home_shard, shard, squares[col_slice], cols[col_slice])
                for home_shard, col_slice in _iter_shard_slices(home_shards, n_cols)
            )

        def index_columns(home_shard, messages):
            senders, squares, cols = messages.flatten()
            local_indexes, first_cols = _factorize(cols.flatten())
            totals = np.bincount(local_indexes, squares.flatten().to_numpy())
            yield home_shard, senders, cols.value_lengths(), local_indexes, totals, cols.flatten().take(
                first_cols
            )

        shard_cols_df = self._shards.select(
            "shard", "homes", "n_cols", "squares", "cols"
        )
        messages_df = map_packed(
            shard_cols_df,
            send_columns,
            extend_schema(
                "shard int, sender int, squares array<double>", cols=keys_type
            ),
        )
        schema = extend_schema(
            "shard int, users binary, n_cols binary, places binary, squares array<double>",
            cols=keys_type,
        )
        return map_packed(self._gathered(messages_df), index_columns, schema)

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self._n_tasks, "shard")

    def _gathered(self, messages_df: DataFrame) -> DataFrame:
        """Group messages by destination shard into a `pieces` array sorted by sender."""
        message = F.struct(*messages_df.drop("shard").columns)
        sorted_messages = F.array_sort(
            F.collect_list(message),
            lambda left, right: left["sender"] - right["sender"],
        )
        return (
            self._dealt(messages_df)
            .groupBy("shard")
            .agg(sorted_messages.alias("pieces"))
        )

    @staticmethod
    def _beside(df: DataFrame, labels_df: DataFrame) -> DataFrame:
        return df.join(labels_df.hint("shuffle_hash"), "shard")

    def _first(self, df: DataFrame, limit: int, *order_by: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.orderBy(*order_by)) - 1
        return _store(
            df.orderBy(*order_by).limit(limit).withColumn("place", rank), self._folder
        )


def _compute_block_means(
    sums: np.ndarray, rows: _PackedAxis, columns: _PackedAxis
) -> np.ndarray:
    n_cells = np.outer(rows.sizes.astype(float), columns.sizes)
    return np.divide(
        sums,
        n_cells,
        out=np.full(sums.shape, sums.sum() / n_cells.sum()),
        where=n_cells > 0,
    )


def fit_two_sided(
    cells: DataFrame,
    n_row_clusters: int = 10,
    n_col_clusters: int = 10,
    seed: int = DEFAULT_SEED,
    iterations: int = 30,
    tolerance: float = 0.03,
) -> TwoSidedFit:
    """Co-cluster a sparse matrix of `cells`, each with non-null `row` and `col` keys of any type and a finite `value`.

    Each iteration reassigns all columns and then all rows, updating the means after each step, so the error never
    increases. Training stops when the fraction reassigned on each axis is at most `tolerance`, or after `iterations`.
    For a given seed, the clusters are deterministic regardless of input order or partitioning. A task holds one
    shard at a time, and a row is never split across shards.
    """
    validate_model_size(n_row_clusters, n_col_clusters)
    validate_model_size(n_col_clusters, n_row_clusters)
    if iterations < 1:
        raise InvalidSettings(f"there must be an iteration or more, not {iterations}")
    spark = cells.sparkSession
    cells = cells.selectExpr("row AS row", "col AS col", "double(value) AS value")
    n_cores = spark.sparkContext.defaultParallelism
    n_shards = n_cores * max(math.ceil(cells.count() / SHARD_CELLS / n_cores), 1)
    n_tasks = n_cores * math.ceil(n_shards / TASK_SHARDS / n_cores)
    with session_settings(spark, SHARD_SPARK_CONF), scratch_folder(
        spark, "two-sided"
    ) as scratch_dir:
        with session_settings(spark, CELL_SPARK_CONF):
            shards_df = _store(_pack_shards(cells, n_shards), scratch_dir)
        n_rows = shards_df.agg(F.sum(F.size("rows"))).first()[0] or 0
        if n_rows < n_row_clusters:
            raise TooFewRows(
                f"{n_row_clusters} clusters need as many usable rows, but there are {n_rows}"
            )
        sum_squares = (
            shards_df.select(F.explode("squares").alias("squares"))
            .agg(F.sum("squares"))
            .first()[0]
        )
        with cached(
            shards_df.drop("squares", "rows", "cols").repartitionById(n_tasks, "shard")
        ) as partitioned_df:
            # Spark only uses a cached DataFrame's partitioning once the cache is materialised.
            partitioned_df.count()
            matrix, columns, errors = (
                _ShardedCells(shards_df, partitioned_df, n_tasks, scratch_dir),
                None,
                [],
            )
            rows, means = matrix.start(cells, n_row_clusters, n_col_clusters, seed)
            for iteration in range(iterations):
                columns, sums, col_change_rate = matrix.move(columns, rows, means.T)
                rows, sums, row_change_rate = matrix.move(
                    rows, columns, _compute_block_means(sums.T, rows, columns)
                )
                means, change_rates = _compute_block_means(sums, rows, columns), (
                    row_change_rate,
                    col_change_rate,
                )
                errors.append(max(sum_squares - float((sums * means).sum()), 0.0))
                log.info(
                    "iteration %d moved %.3f of the rows, %.3f of the columns",
                    iteration,
                    *change_rates,
                )
                if max(change_rates) <= tolerance:
                    break
        rows, columns = map(matrix.unpacked, (rows, columns))
    return TwoSidedFit(
        rows,
        columns,
        means,
        errors,
        sum_squares - float(sums.sum() ** 2 / n_rows / columns.sizes.sum()),
    )
