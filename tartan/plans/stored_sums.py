"""Persisted block sums that are updated incrementally, so new or changed rows never require reassigning the rest."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tartan.errors import StateConflict
from tartan.frames import ObservedDataFrame, cached
from tartan.models import BlockModel
from tartan.operators.blocks import (
    BLOCK_KEYS,
    BLOCK_SUMS_SCHEMA,
    EXACT_SUMS_SCHEMA,
    compute_block_sums,
    compute_exact_block_sums,
    merge_block_sums,
    round_exact_sums,
)
from tartan.sources.feed import (
    VERSION_COLUMNS,
    VERSIONED_ID_SCHEMA,
    to_initial_versions,
    to_row_versions,
)
from tartan.sources.keyed_table import (
    KeyedTable,
    NumberedTableStore,
    get_latest_versions,
)
from tartan.sources.model_store import pin_model
from tartan.storage import overwrite_partitions

# Number of row id quantiles collected while computing the initial sums, used to range-partition the matrix into files.
NUM_QUANTILES = 2000


class BatchBlockSums:
    """A table of block sums for a single model, partitioned by batch (for example, by day)."""

    def __init__(self, spark: SparkSession, folder: str, model: BlockModel):
        pin_model(spark, f"{folder}/model", model)
        self._spark = spark
        self._path = f"{folder}/sums"
        self._model = model

    def process(self, rows: DataFrame, batch_col: Column) -> None:
        """Compute the block sums of `rows` per `batch_col` value and overwrite the matching partitions."""
        batched_df = rows.withColumn("batch", batch_col.cast("string"))
        # Add a zero row per batch so its partition is overwritten even if it no longer has any valid rows.
        placeholder_df = (
            batched_df.select("batch")
            .distinct()
            .selectExpr("batch", "0", "0", "0L", "0D")
        )
        sums_df = compute_block_sums(batched_df, self._model, "batch").union(
            placeholder_df
        )
        overwrite_partitions(
            sums_df.repartition(self._spark.sparkContext.defaultParallelism, "batch"),
            self._path,
            "batch",
        )

    def merged(self) -> DataFrame:
        """Aggregate all batches with `merge_block_sums`, reading only the stored sums."""
        stored_df = self._spark.read.schema(
            f"{BLOCK_SUMS_SCHEMA}, batch string"
        ).parquet(self._path)
        return merge_block_sums(stored_df, self._model)


class IncrementalBlockSums:
    """A stored matrix and its block sums, maintained from insert, update and delete messages.

    The sums are exact, so deleting a value of any magnitude leaves no rounding error. Each `apply` call with changes
    creates a revision, which is committed by the matrix upsert. A call that fails partway is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str, model: BlockModel):
        pin_model(spark, f"{folder}/model", model)
        self._model = model
        schema = f"{VERSIONED_ID_SCHEMA}, features array<double>"
        self._matrix = KeyedTable(
            spark, f"{folder}/matrix", schema, ["row_id"], VERSION_COLUMNS
        )
        self._sums = NumberedTableStore(spark, f"{folder}/sums", EXACT_SUMS_SCHEMA)

    def load(self, rows: DataFrame) -> None:
        """Write the initial `rows` and their sums as revision 0. Any message is treated as newer than these rows."""
        if self._matrix.step:
            raise StateConflict("the matrix has been revised since it was loaded")
        probabilities = ", ".join(f"{i / NUM_QUANTILES}D" for i in range(NUM_QUANTILES))
        quantiles_expr = (
            f"approx_percentile(bigint(row_id), array({probabilities})) AS quantiles"
        )
        observed = ObservedDataFrame(
            rows.select("row_id", "features"), "count(*) AS n_rows", quantiles_expr
        )
        self._sums.write(
            0,
            compute_exact_block_sums(
                observed.rows.withColumn("sign", F.lit(1)), self._model
            ),
        )
        metrics = observed.values()
        self._matrix.load(
            to_initial_versions(rows), metrics["n_rows"], metrics["quantiles"] or ()
        )

    def apply(self, messages: DataFrame) -> int:
        """Upsert each row's latest message if it is newer than the stored row, and return the resulting revision.

        Replaced rows are subtracted from the sums and new rows are added. If no message is newer, nothing is written.
        """
        revision = self._revision()
        incoming_df = get_latest_versions(
            to_row_versions(messages), ["row_id"], VERSION_COLUMNS
        )
        with cached(incoming_df), cached(self._changes(incoming_df)) as changes_df:
            if changes_df.isEmpty():
                return revision
            signed_df = changes_df.selectExpr(
                "stack(2, 1, features, -1, old.features) AS (sign, features)"
            )
            grouped_sums = (
                self._sums.read(revision)
                .union(compute_exact_block_sums(signed_df, self._model))
                .groupBy(*BLOCK_KEYS, "scale")
            )
            updated_sums_df = grouped_sums.agg(
                F.sum("n_cells").alias("n_cells"), F.sum("units").alias("units")
            )
            self._sums.write(
                revision + 1, updated_sums_df.filter("n_cells > 0").coalesce(1)
            )
            self._matrix.upsert(revision + 1, changes_df)
        return revision + 1

    def matrix(self) -> DataFrame:
        """Return the current rows, including invalid ones, each with the version of its last applied message."""
        return self._matrix.read().filter(F.col("features").isNotNull())

    def blocks(self, revision: int | None = None) -> DataFrame:
        """Return each block's `n_cells`, `cell_sum` and mean (`prototype`) at `revision`, by default the latest."""
        sums_df = self._sums.read(self._revision() if revision is None else revision)
        return merge_block_sums(round_exact_sums(sums_df), self._model).drop(
            "n_batches"
        )

    def _changes(self, incoming_df: DataFrame) -> DataFrame:
        """Filter `incoming_df` (one version per row) to versions newer than the stored row, attached as `old`."""
        stored_df = self._matrix.look_up(incoming_df.select("row_id"))
        joined_df = incoming_df.join(
            stored_df.selectExpr("row_id", "struct(*) AS old"), "row_id", "left"
        )
        return joined_df.filter("(sent_at, arrival_id) > (old.sent_at, old.arrival_id)")

    def _revision(self) -> int:
        revision = self._matrix.step
        if revision is None:
            raise StateConflict("no matrix has been loaded yet")
        return revision
