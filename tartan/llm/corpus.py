"""Shared utilities for corpus operators: row keys, scratch tables, spans, and skew-aware joins."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from itertools import count, groupby
from operator import itemgetter

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tartan.session import session_settings
from tartan.storage import scratch_folder, stage

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
# A materialized table no longer needs its upstream shuffle files, so they can be deleted immediately.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Token ids are mostly zero bytes, which Parquet's default codec compresses poorly.
ID_COMPRESSION_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}
# Keys with at most this many rows are not worth salting.
MIN_ROWS_PER_SALT = 128


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select doc_id, text (with nulls replaced by empty strings) and `row_key`."""
    return documents.select(
        F.col("doc_id").cast("long"),
        text_or_empty().alias("text"),
        row_key().alias("row_key"),
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Build a join key that distinguishes rows even with null or duplicate ids. It sorts by id, nulls first.

    Only duplicate rows, with the same id and text, share a key.
    """
    # Match the type of a persisted key exactly. A mismatch would add a cast to the join and lose its partitioning.
    return F.struct("doc_id", F.xxhash64(text_or_empty())).cast(
        "struct<doc_id: bigint, version: bigint>"
    )


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that does not collide with any column of `df`."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_{prefix}_{suffix}") not in existing
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class BroadcastModel:
    """A bounded-size model, broadcast once per executor. Unlike a plain broadcast, it includes class definitions."""

    def __init__(self, spark: SparkSession, model):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))

    @cached_property
    def value(self):
        """The deserialized model, for use inside a task."""
        return cloudpickle.loads(self._pickled.value)


class WorkerResourcePool:
    """A per-worker pool that reuses an expensive resource, such as a tokenizer and its cache, across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[[], object]):
        self._shared = spark.sparkContext.broadcast((cloudpickle.dumps(factory), []))

    @contextmanager
    def borrowed(self) -> Iterator:
        """Borrow the worker's instance inside a task. It is not returned to the pool if the task fails."""
        pickled_factory, pool = self._shared.value
        resource = pool.pop() if pool else cloudpickle.loads(pickled_factory)()
        yield resource
        pool.append(resource)


class ScratchStorage:
    """Stores intermediate tables in the shared folder to truncate lineage and survive executor loss."""

    def __init__(self, folder: str):
        self._folder, self._numbers = folder, count()

    def stage(self, df: DataFrame, label: str) -> DataFrame:
        """Materialize `df` as Parquet and read it back."""
        path = f"{self._folder}/{next(self._numbers)}-{label}"
        df.write.parquet(path)
        return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[ScratchStorage]:
    """Yield scratch storage that is deleted on exit. Results must be written elsewhere before then."""
    with scratch_folder(spark, label) as folder, session_settings(
        spark, SHUFFLE_CLEANUP_SETTINGS
    ):
        yield ScratchStorage(folder)


def _detect_skew_threshold(counts: DataFrame) -> int | None:
    """Return the skew threshold (half the average partition size) if any key's `count` exceeds it, else None."""
    total_rows, max_count = counts.agg(F.sum("count"), F.max("count")).first()
    threshold = max(
        MIN_ROWS_PER_SALT,
        (total_rows or 0) // (2 * get_shuffle_partitions(counts.sparkSession)),
    )
    return threshold if (max_count or 0) > threshold else None


def _salts_per_key(counts: DataFrame, key_hash: str) -> Column:
    """Return each key's salt count: 1, or for a hot key, a power of two that brings it within the skew threshold.

    There are at most two hot keys per shuffle partition, which bounds the hashes that are collected and inlined.
    """
    n_salts = F.lit(1)
    if threshold := _detect_skew_threshold(counts):
        hot_keys = counts.filter(f"count > {threshold}").selectExpr(
            f"ceil(log2(count / {threshold}))", key_hash
        )
        for exponent, rows in groupby(sorted(hot_keys.collect()), itemgetter(0)):
            hashes = ", ".join(str(hash_value) for _, hash_value in rows)
            n_salts = F.when(
                F.expr(f"{key_hash} IN ({hashes})"), 1 << exponent
            ).otherwise(n_salts)
    return n_salts


def spread_join(
    facts: DataFrame,
    table: DataFrame,
    keys: list[str],
    counts: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join `facts` to a `table` with one row per key, salting hot keys to avoid skew.

    Fact rows with a hot key are salted, and the matching table row is replicated per salt. `counts` optionally holds
    the keys and their precomputed `count` of fact rows. It only affects partitioning, never the result.
    """
    dtypes = dict(facts.dtypes)
    key_hash = f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys)})"
    n_salts = _salts_per_key(
        facts.groupBy(*keys).count() if counts is None else counts, key_hash
    )
    salt_col = unique_column_name(table, "salt")
    # Only the partition id distinguishes identical fact rows. Unlike a random number, it is stable across task retries.
    salted_facts = facts.withColumn(
        salt_col, F.pmod(F.hash(*facts.columns, F.spark_partition_id()), n_salts)
    )
    replicated_table = table.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_facts.join(replicated_table, [*keys, salt_col], how).drop(salt_col)


def with_row_numbers(
    rows: DataFrame, key: str, order_by: list[str], output_col: str
) -> DataFrame:
    """Add `output_col`, the 1-based row number within each `key` sorted by `order_by`, while avoiding skew.

    Keys above the skew threshold are range-partitioned and sorted, and each range is offset by the row count of the
    preceding ones. There are at most two such keys per shuffle partition. Ties are broken arbitrarily.
    """
    counts = rows.groupBy(key).count()
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    if not (threshold := _detect_skew_threshold(counts)):
        return rows.withColumn(output_col, row_number.cast("long"))
    hot_keys = counts.filter(F.col("count") > threshold).select(F.xxhash64(key))
    is_hot = F.xxhash64(key).isin([hash_value for (hash_value,) in hot_keys.collect()])
    row_id, range_id, offset = (
        unique_column_name(rows, prefix) for prefix in ("place", "run", "shift")
    )
    # A materialized row id breaks ties, so that identical rows can also be split across ranges.
    hot_rows = stage(
        rows.filter(is_hot).withColumn(row_id, F.monotonically_increasing_id()),
        "hot-rows",
    )
    ranged = hot_rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), key, *order_by, row_id
    )
    id_cols = {
        row_id: F.monotonically_increasing_id(),
        range_id: F.struct(key, F.spark_partition_id().alias(range_id)),
    }
    ranged = stage(
        ranged.sortWithinPartitions(key, *order_by, row_id).withColumns(id_cols),
        "sorted-rows",
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy(F.col(range_id)[key]).orderBy(range_id)
    )
    offsets = ranged.groupBy(range_id).agg(
        (running_count - F.max(row_id)).alias(offset)
    )
    numbered = (
        ranged.join(offsets, range_id)
        .withColumn(output_col, F.col(row_id) + F.col(offset))
        .drop(row_id, range_id, offset)
    )
    return (
        rows.filter(~is_hot)
        .withColumn(output_col, row_number.cast("long"))
        .unionByName(numbered)
    )


def has_skewed_doc_id(rows: DataFrame) -> bool:
    """Check whether any doc_id, including null, is skewed, without reading text. If none is, no row key is either."""
    return _detect_skew_threshold(rows.groupBy("doc_id").count()) is not None


def join_row_results(rows: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `rows`, which must have a doc_id column, to `results`, which must be unique on row_key."""
    if has_skewed_doc_id(rows):
        return spread_join(rows, results, ["row_key"], how="left")
    return rows.join(results, "row_key", "left")


def one_row_per_key(
    rows: DataFrame, wanted: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or semi join `rows`, which must have a doc_id column, to `wanted` and deduplicate on the row `key`.

    If a row is heavily duplicated, each task deduplicates before the shuffle, at the cost of a sort.
    """
    if has_skewed_doc_id(rows):
        return rows.dropDuplicates([key]).join(wanted, key, how)
    return rows.join(wanted, key, how).dropDuplicates([key])


def merge_spans(ranges: DataFrame, key: str = "row_key") -> DataFrame:
    """Merge each `key`'s overlapping or adjacent half-open ranges (start, end) into a sorted `spans` array.

    No range may be strictly contained in another, which holds for runs of fixed-length windows.
    """
    span = F.struct("start", "end").cast("struct<start: int, end: int>")
    grouped = ranges.groupBy(key).agg(F.sort_array(F.collect_set(span)).alias("ranges"))
    return grouped.selectExpr(
        key,
        """zip_with(
            filter(ranges, (this, i) -> coalesce(get(ranges, i - 1).end < this.start, true)),
            filter(ranges, (this, i) -> coalesce(get(ranges, i + 1).start > this.end, true)),
            (opening, closing) -> named_struct('start', opening.start, 'end', closing.end)
        ) AS spans""",
    )


def with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add `spans` to every row of `texts`, defaulting to an empty array.

    Spans grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts.
    """
    empty_spans = F.array().cast(spans.schema["spans"].dataType)
    return join_row_results(texts, spans.hint("shuffle_hash")).withColumn(
        "spans", F.coalesce("spans", empty_spans)
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of the spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would recompute or copy it on every use."""
    return F.transform(F.array(value), body)[0]


def slice_uncovered_ranges(
    spans: Column, length: Column, slice_fn: Callable[[Column, Column], Column]
) -> Column:
    """Apply `slice_fn(start, end)` to each gap before, between and after the spans, including empty gaps."""
    return F.zip_with(
        F.array_prepend(spans["end"], 0),
        F.array_append(spans["start"], length),
        slice_fn,
    )
