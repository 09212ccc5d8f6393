"""Incremental exact deduplication of a folder of documents, using streaming state that never expires."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tartan.errors import StateConflict
from tartan.frames import dataframe_from_rows
from tartan.llm.bloom import KEYS_PER_WORD, MAX_WORDS, BloomFilter
from tartan.llm.corpus import ScratchStorage, scratch_tables, spread_join, text_or_empty
from tartan.session import session_settings
from tartan.storage import exists, list_names, stage, write_table
from tartan.streaming.base import ROCKSDB_STATE_SETTINGS

STATE_SETTINGS = {
    **ROCKSDB_STATE_SETTINGS,
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise every state partition preallocates several megabytes of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
SOURCE_SCHEMA = "doc_id bigint, text string"
LOCATOR_TYPE = "struct<file: string, row: bigint>"
KEPT_ROW_TYPE = f"struct<doc_id: bigint, locator: {LOCATOR_TYPE}>"
SCHEMAS = {
    "arrivals": f"doc_id bigint, digest string, locator {LOCATOR_TYPE}, batch bigint",
    "groups": f"digest string, count bigint, keeper {KEPT_ROW_TYPE}, content {LOCATOR_TYPE}, batch bigint",
    "collisions": f"digest string, locator {LOCATOR_TYPE}, other_text string, batch bigint",
}
# File names are hashed into this many buckets for file pruning, which bounds the data collected to the driver.
FILE_SLOTS = 1 << 16
# Above this many locators, the Bloom filter has too many false positives and must be followed by an exact join.
MAX_BLOOM_LOCATORS = MAX_WORDS * KEYS_PER_WORD


def sha256(text: Column) -> Column:
    """Return the SHA-256 of the UTF-8 text as lowercase hex."""
    return F.sha2(text, 256)


def _normalised_text() -> Column:
    text = text_or_empty()
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def _file_name() -> Column:
    # Streaming and batch reads report the same URI with different numbers of slashes after the scheme.
    return F.regexp_replace("_metadata.file_path", "^([^/]+:)/+", "$1/")


def _locator() -> Column:
    return F.struct(
        _file_name().alias("file"), F.col("_metadata.row_index").alias("row")
    ).alias("locator")


def _group_aggregates() -> list[Column]:
    return [
        F.count("*").alias("count"),
        F.max(F.struct("doc_id", "locator")).alias("keeper"),
    ]


def _get_latest_state(updates: DataFrame) -> DataFrame:
    """Return the latest state for each digest. Counts only increase, so duplicate log entries are harmless."""
    latest_state = F.max(F.struct("count", "keeper", "content")).alias("state")
    return updates.groupBy("digest").agg(latest_state).select("digest", "state.*")


class ExactDeduplicator:
    """Finds the texts in the Parquet files under `source` that are identical after lower-casing A-Z.

    For each digest, RocksDB state permanently stores the row count, the id of the retained row, and a locator
    (file and row) of the first-seen text. Texts are never stored in state. A row with a known digest is a *hit*;
    its bytes are compared with those at the locator, so a hash collision never merges different texts.

    Files are ingested in micro-batches of about `batch_bytes`. A batch reads its own rows and the files its hits
    reference, but no logs from earlier batches. All state is stored in `folder`, and a new instance on that folder
    resumes from it, even after a mid-batch failure. Source files must not change once they have been ingested.

    Null text is treated as empty. Among duplicates, the largest doc_id is retained, with null ids sorting lowest.
    Identical rows are counted individually, and only one is retained. Only the doc_id and text columns are read.
    State size is independent of text length. An empty table or folder produces no decisions.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
        batch_bytes: int = 1 << 40,
    ):
        if exists(spark, f"{folder}/arrivals/_spark_metadata"):
            raise StateConflict(
                f"{folder} holds logs that are not kept by batch; start again in a new folder"
            )
        self.spark = spark
        self.source = source
        self.folder = folder
        self.digest = digest
        self.batch_bytes = batch_bytes

    def catch_up(self) -> None:
        """Ingest all unprocessed files and block until done."""
        self._intake().trigger(availableNow=True).start().awaitTermination()

    def follow(self, interval: str = "1 minute") -> StreamingQuery:
        """Poll for new files every `interval` until the returned query is stopped."""
        return self._intake().trigger(processingTime=interval).start()

    def decisions(self) -> DataFrame:
        """Return doc_id, keep_id, group_size, kept and digest for each ingested row, as of the last committed batch."""
        last_batch_id = max(
            map(int, list_names(self.spark, f"{self.folder}/collisions")), default=-1
        )
        arrivals, updates, collisions = (
            self._read(name).filter(F.col("batch") <= last_batch_id) for name in SCHEMAS
        )
        # The variant is empty for a digest's first-seen text, and otherwise contains the colliding text.
        variant = F.coalesce(F.concat(F.lit("="), "other_text"), F.lit("")).alias(
            "variant"
        )
        rows = arrivals.join(collisions, ["digest", "locator"], "left").select(
            "doc_id", "digest", "locator", variant
        )
        colliding_digests = collisions.select("digest").distinct()
        duplicate_groups = _get_latest_state(updates.filter("count > 1"))
        verified_groups = duplicate_groups.join(
            colliding_digests, "digest", "left_anti"
        ).withColumn("variant", F.lit(""))
        split_groups = (
            rows.join(colliding_digests, "digest", "left_semi")
            .groupBy("digest", "variant")
            .agg(*_group_aggregates())
        )
        groups = stage(
            verified_groups.drop("content").unionByName(split_groups), "equal-texts"
        )
        # Rows with a unique digest have no group and are always retained, so they can bypass the shuffle.
        bloom_filter = BloomFilter(groups, "digest")
        joined = spread_join(
            bloom_filter.possible(rows),
            groups.hint("merge"),
            ["digest", "variant"],
            groups,
            "left",
        )
        all_rows = joined.unionByName(
            bloom_filter.absent(arrivals), allowMissingColumns=True
        )
        retained_row = F.coalesce("keeper", F.struct("doc_id", "locator"))
        return all_rows.filter("digest IS NOT NULL").select(
            "doc_id",
            retained_row["doc_id"].alias("keep_id"),
            F.coalesce("count", F.lit(1)).alias("group_size"),
            (F.col("locator") == retained_row["locator"]).alias("kept"),
            "digest",
        )

    def _intake(self) -> DataStreamWriter:
        documents = self._stream(
            self.source, SOURCE_SCHEMA, maxBytesPerTrigger=self.batch_bytes
        )
        writer = documents.select(
            "doc_id", self.digest(_normalised_text()).alias("digest"), _locator()
        ).writeStream
        return writer.foreachBatch(self._take_in).option(
            "checkpointLocation", f"{self.folder}/checkpoints/arrivals"
        )

    def _take_in(self, arrivals: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. Each step is idempotent. The collision log is written last, as the commit marker."""
        self._log_once(arrivals, "arrivals", batch_id)
        self._update_state(batch_id)
        self._check_hits(batch_id)

    def _update_state(self, batch_id: int) -> None:
        """Aggregate the logged arrivals into the keyed state, and log the state updates."""

        def log_updates(updates: DataFrame, _: int) -> None:
            updates.withColumn("batch", F.lit(batch_id).cast("long")).write.parquet(
                path, mode="append"
            )

        path = f"{self.folder}/groups/{batch_id}"
        first_seen = F.min(F.struct("batch", "locator"))["locator"].alias("content")
        arrivals = self._stream(f"{self.folder}/arrivals", SCHEMAS["arrivals"])
        writer = (
            arrivals.groupBy("digest")
            .agg(*_group_aggregates(), first_seen)
            .writeStream.outputMode("update")
        )
        writer = writer.foreachBatch(log_updates).trigger(availableNow=True)
        with session_settings(self.spark, STATE_SETTINGS):
            query = writer.start(checkpointLocation=f"{self.folder}/checkpoints/groups")
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _check_hits(self, batch_id: int) -> None:
        """Compare each hit in the batch with its digest's first-seen text, and log mismatches as hash collisions."""
        # Locators and duplicates compress so well that, without hints, Spark would underestimate and broadcast them.
        with scratch_tables(self.spark, "hits") as scratch:
            duplicate_groups = scratch.stage(
                _get_latest_state(
                    self._read("groups", batch_id).filter("count > 1")
                ).drop("keeper"),
                "shared",
            )
            candidates = BloomFilter(duplicate_groups, "digest").possible(
                self._read("arrivals", batch_id)
            )
            hits = spread_join(candidates, duplicate_groups.hint("merge"), ["digest"])
            hits = scratch.stage(
                hits.filter("locator != content").select(
                    "digest", "locator", "content"
                ),
                "hits",
            )
            # Grouping compares the bytes in a single shuffle: a digest with one distinct text has no collisions.
            texts = self._texts_for(hits, scratch).select("text").distinct()
            colliding_digests = (
                texts.groupBy(self.digest(F.col("text")).alias("digest"))
                .count()
                .filter("count > 1")
            )
            colliding_digests = scratch.stage(
                colliding_digests.select("digest"), "disputed"
            )
            self._log_once(
                self._differing(hits, colliding_digests, scratch),
                "collisions",
                batch_id,
            )

    def _differing(
        self, hits: DataFrame, colliding_digests: DataFrame, scratch: ScratchStorage
    ) -> DataFrame:
        """Return the hits on `colliding_digests` whose text differs from their digest's first-seen text."""
        if colliding_digests.isEmpty():
            return dataframe_from_rows(self.spark, SCHEMAS["collisions"], [])
        hits = scratch.stage(
            spread_join(hits, colliding_digests.hint("merge"), ["digest"]),
            "disputed-hits",
        )
        texts = scratch.stage(self._texts_for(hits, scratch), "texts").hint("merge")
        text_pairs = spread_join(
            hits.join(texts, "locator"),
            texts.toDF("content", "stored_text"),
            ["content"],
            counts=hits.groupBy("content").count(),
        )
        return text_pairs.filter("text != stored_text").selectExpr(
            "digest", "locator", "text AS other_text"
        )

    def _texts_for(self, hits: DataFrame, scratch: ScratchStorage) -> DataFrame:
        """Read the locator and text of each hit and its first-seen row, plus a few Bloom filter false positives."""

        def file_bucket(file: Column) -> Column:
            return F.pmod(F.hash(file), F.lit(FILE_SLOTS))

        locators = hits.select(
            F.explode(F.array("locator", "content")).alias("locator")
        ).distinct()
        locators = scratch.stage(locators, "wanted")
        bucket_mask = bytearray(FILE_SLOTS)
        for (bucket,) in (
            locators.select(file_bucket(F.col("locator.file"))).distinct().collect()
        ):
            bucket_mask[bucket] = 1
        source = self.spark.read.schema(SOURCE_SCHEMA).parquet(
            self.source, recursiveFileLookup=True
        )
        source = source.filter(
            F.substring(F.lit(bytes(bucket_mask)), file_bucket(_file_name()) + 1, 1)
            == b"\x01"
        )
        rows = BloomFilter(locators, "locator").possible(
            source.select(_locator(), "text")
        )
        if locators.count() > MAX_BLOOM_LOCATORS:
            rows = rows.join(locators.hint("shuffle_hash"), "locator", "left_semi")
        return rows.withColumn("text", _normalised_text())

    def _stream(self, path: str, schema: str, **options) -> DataFrame:
        # Pick up unseen files regardless of their modification time.
        reader = self.spark.readStream.schema(schema).options(
            maxFileAge="36500d", **options
        )
        return reader.parquet(path, recursiveFileLookup=True)

    def _log_once(self, df: DataFrame, log_name: str, batch_id: int) -> None:
        if not exists(self.spark, path := f"{self.folder}/{log_name}/{batch_id}"):
            write_table(df.withColumn("batch", F.lit(batch_id).cast("long")), path)

    def _read(self, log_name: str, batch_id: int | None = None) -> DataFrame:
        path = (
            f"{self.folder}/{log_name}"
            if batch_id is None
            else f"{self.folder}/{log_name}/{batch_id}"
        )
        if not exists(self.spark, path):
            return dataframe_from_rows(self.spark, SCHEMAS[log_name], [])
        return self.spark.read.schema(SCHEMAS[log_name]).parquet(
            path, recursiveFileLookup=True
        )
