"""Removal of long byte substrings that occur more than once in a corpus, using merged Burrows-Wheeler transforms.

A single transform (BWT) of the whole corpus would have to run in one task, so suffixes are first partitioned in a way
that colocates identical windows (see `anchors`):

1. Split texts into pieces. Drop pieces whose anchor occurs nowhere else, since they cannot contain a repeat.
2. Deduplicate identical pieces into one weighted string, so a million copies cost no more than two.
3. Hash-partition strings by anchor into *buckets* of bounded size, and split each bucket into shards.
4. Build the BWT of each shard in one stage. In the next, merge the BWTs of each bucket, compute the common prefixes,
   and extract the repeated windows from the resulting intervals.

The strings of a hot anchor, one too large for a bucket, are processed recursively with longer anchors. In the base
case the anchor is the whole window, which leaves one string, or a few single-byte runs of different lengths.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tartan.errors import InvalidSettings
from tartan.frames import broadcast_if_small
from tartan.llm import bwt
from tartan.llm.anchors import split_by_anchor
from tartan.llm.corpus import (
    ScratchStorage,
    covered_length,
    has_skewed_doc_id,
    let,
    merge_spans,
    scratch_tables,
    spread_join,
    select_keyed_texts,
    slice_uncovered_ranges,
    with_spans,
)
from tartan.llm.text import runs_of, text_bytes, find_true_runs
from tartan.storage import stage

INITIAL_ANCHOR_BYTES = 32
SHARDS_PER_BUCKET = 4
# Identical pieces are matched on a 128-bit key: the anchor hash and the content hash.
SUBSTRING_KEY_COLUMNS = ["anchor", "digest"]
SUBSTRING_KEY_TYPE = "struct<anchor: bigint, digest: bigint>"


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, start + 1, end - start)


def _with_bytes(data: Column, piece: Column) -> Column:
    return piece.withField(
        "bytes", _slice_bytes(data, piece["start"], piece["start"] + piece["length"])
    )


@dataclass(frozen=True)
class _RepeatedWindowSearch:
    """One recursion level of the repeated-window search. Input texts are (key, bytes, weight), with weight 1 or 2."""

    window: int
    anchor_bytes: int
    bucket_bytes: int

    def repeated_ranges(self, texts: DataFrame, scratch: ScratchStorage) -> DataFrame:
        """Return ranges (key, start, end) whose union is exactly the bytes covered by repeated windows."""
        pieces = scratch.stage(self._pieces(texts), "pieces")
        anchors = pieces.groupBy("anchor").agg(
            F.count("*").alias("count"),
            F.bool_or(F.col("recurs") | (F.col("weight") > 1)).alias("recurs"),
        )
        anchors = scratch.stage(
            anchors.filter("count > 1 OR recurs").drop("recurs"), "anchors"
        )
        candidates = spread_join(
            pieces.drop("recurs"), anchors, ["anchor"], counts=anchors
        )
        pieces = scratch.stage(candidates.drop("count"), "shared")
        strings = scratch.stage(self._strings(pieces, texts), "strings")

        repeats = merge_spans(self._repeats_in(strings, scratch), "key")
        repeats = scratch.stage(repeats.select("key.*", "spans"), "repeats")
        piece_spans = spread_join(
            pieces, repeats, SUBSTRING_KEY_COLUMNS, counts=strings
        ).withColumn("span", F.explode("spans"))
        return piece_spans.selectExpr(
            "key", "start + span.start AS start", "start + span.end AS end"
        )

    def _pieces(self, texts: DataFrame) -> DataFrame:
        def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                batch[row_slice]
                for batch in batches
                for row_slice in runs_of(batch["bytes"])
            ):
                data, offsets = text_bytes(chunk["bytes"])
                pieces = split_by_anchor(data, offsets, self.window, self.anchor_bytes)
                text_indices, view = pieces.pop("text"), memoryview(data)
                ranges = zip(
                    (offsets[text_indices] + pieces["start"]).tolist(),
                    pieces["length"].tolist(),
                )
                digests = np.array(
                    [
                        xxh3_64_intdigest(view[start : start + size])
                        for start, size in ranges
                    ],
                    np.uint64,
                )
                parent_columns = {
                    name: chunk[name].take(text_indices) for name in ("key", "weight")
                }
                yield pa.record_batch(
                    {**parent_columns, **pieces, "digest": digests.view(np.int64)}
                )

        piece_schema = "weight int, start bigint, length bigint, anchor bigint, recurs boolean, digest bigint"
        eligible_texts = texts.filter(F.length("bytes") >= self.window)
        return eligible_texts.mapInArrow(
            split_texts, f"key {dict(texts.dtypes)['key']}, {piece_schema}"
        )

    @staticmethod
    def _strings(pieces: DataFrame, texts: DataFrame) -> DataFrame:
        """Return each distinct piece with its weight, `count` and bytes, sliced from one text that contains it."""
        distinct_pieces = pieces.groupBy(*SUBSTRING_KEY_COLUMNS).agg(
            F.min(F.struct("key", "start", "length")).alias("place"),
            F.least(F.sum("weight"), F.lit(2)).cast("int").alias("weight"),
            F.count("*").alias("count"),
        )
        piece_struct = F.struct(
            *SUBSTRING_KEY_COLUMNS, "weight", "count", "place.start", "place.length"
        )
        pieces_by_text = distinct_pieces.groupBy("place.key").agg(
            F.collect_list(piece_struct).alias("orders")
        )
        source_texts = (
            texts.select("key", "bytes")
            .join(pieces_by_text, "key")
            .dropDuplicates(["key"])
        )
        pieces_with_bytes = let(
            F.col("bytes"),
            lambda data: F.transform("orders", partial(_with_bytes, data)),
        )
        return source_texts.select(F.inline(pieces_with_bytes)).drop("start")

    def _repeats_in(self, strings: DataFrame, scratch: ScratchStorage) -> DataFrame:
        """Find runs of repeated windows in the distinct strings, keyed by anchor and digest."""
        anchor_sizes = strings.groupBy("anchor").agg(F.sum("length").alias("load"))
        is_hot = (F.col("load") > self.bucket_bytes) & F.lit(
            self.anchor_bytes < self.window
        )
        n_bytes, n_hot = anchor_sizes.agg(
            F.sum(F.when(~is_hot, F.col("load"))), F.count_if(is_hot)
        ).first()
        n_buckets = math.ceil((n_bytes or 1) / self.bucket_bytes)
        texts = strings.select(
            "anchor", F.struct(*SUBSTRING_KEY_COLUMNS).alias("key"), "bytes", "weight"
        )
        if not n_hot:
            return self._merge_buckets(texts, n_buckets)

        hot_anchors = scratch.stage(anchor_sizes.filter(is_hot), "hot-anchors")
        flagged = texts.join(
            broadcast_if_small(hot_anchors, 2 * n_hot), "anchor", "left"
        )
        next_level = _RepeatedWindowSearch(
            self.window,
            self.window - (self.window - self.anchor_bytes) // 16,
            self.bucket_bytes,
        )
        hot_ranges = next_level.repeated_ranges(
            flagged.filter("load IS NOT NULL").select("key", "bytes", "weight"), scratch
        )
        return self._merge_buckets(
            flagged.filter("load IS NULL").select(texts.columns), n_buckets
        ).unionByName(hot_ranges)

    def _merge_buckets(self, texts: DataFrame, n_buckets: int) -> DataFrame:
        def transform_shard(shard: pa.Table) -> pa.Table:
            keys, strings, weights = (
                shard[name].combine_chunks() for name in ("key", "bytes", "weight")
            )
            shard_bwt = bwt.transform(*text_bytes(strings))
            fields = {
                "key": keys,
                "weight": weights,
                "start_row": shard_bwt.start_rows,
                "length": shard_bwt.lengths,
            }
            metadata = pa.ListArray.from_arrays(
                [0, len(shard)], pa.record_batch(fields).to_struct_array()
            )
            preceding = [shard_bwt.preceding.tobytes()]
            return pa.table(
                {
                    "bucket": shard["bucket"][:1],
                    "preceding": preceding,
                    "strings": metadata,
                }
            )

        def merge_shards(shards: pa.Table) -> pa.Table:
            metadata = [strings.values for strings in shards["strings"]]
            transforms = [
                bwt.BurrowsWheelerTransform(
                    np.frombuffer(preceding.as_buffer(), np.uint8),
                    strings.field("start_row").to_numpy(),
                    strings.field("length").to_numpy(),
                )
                for preceding, strings in zip(shards["preceding"], metadata)
            ]
            strings = pa.concat_arrays(metadata)
            repeat_mask = bwt.MergedTransform(transforms, self.window).repeated_rows(
                self.window, strings.field("weight").to_numpy()
            )
            width = repeat_mask.shape[1]
            starts, stops = find_true_runs(
                repeat_mask.ravel(), np.arange(0, repeat_mask.size, width)
            )
            string_indices, span_starts = np.divmod(starts, width)
            span_ends = span_starts + stops - starts + self.window - 1
            return pa.table(
                {
                    "key": strings.field("key").take(string_indices),
                    "start": span_starts,
                    "end": span_ends,
                }
            )

        bucket = F.pmod(F.xxhash64("anchor"), F.lit(n_buckets))
        shard = F.pmod("key.digest", F.lit(SHARDS_PER_BUCKET))
        shards = (
            texts.withColumns({"bucket": bucket, "shard": shard})
            .drop("anchor")
            .groupBy("bucket", "shard")
        )
        metadata_type = f"array<struct<key: {SUBSTRING_KEY_TYPE}, weight: int, start_row: bigint, length: bigint>>"
        transforms = shards.applyInArrow(
            transform_shard, f"bucket bigint, preceding binary, strings {metadata_type}"
        )
        return transforms.groupBy("bucket").applyInArrow(
            merge_shards, f"key {SUBSTRING_KEY_TYPE}, start bigint, end bigint"
        )


def _to_weighted_texts(texts: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Return key, bytes and weight. If doc_id is skewed, first collapse duplicate rows into one row of weight 2."""
    if not has_skewed_doc_id(texts):
        return texts.selectExpr("row_key AS key", "bytes", "1 AS weight")
    by_key = texts.groupBy(F.col("row_key").alias("key"))
    weight = F.least(F.count("*"), F.lit(2)).cast("int")
    return scratch.stage(
        by_key.agg(F.first("bytes").alias("bytes"), weight.alias("weight")),
        "distinct-rows",
    )


def remove_repeated_strings(
    documents: DataFrame, min_bytes: int = 200, bucket_bytes: int = 1 << 17
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also occurs elsewhere in the corpus.

    All occurrences are removed, including those within one document. Matches may overlap, never span documents, and
    are computed on the original input. Returns one row per input row: doc_id, n_bytes, n_removed, spans (the removed
    UTF-8 byte ranges, zero-based and end-exclusive) and kept, which is binary because a span may split a character.

    Null text is treated as empty, and texts shorter than `min_bytes` are unchanged. Ids do not affect matching and may
    be null or duplicated. Duplicate rows count as repeats of each other. A merge needs about 300 times `bucket_bytes`
    of memory, and a task must fit its longest text in memory. Other columns are ignored, and empty input gives empty
    output.
    """
    if min_bytes < 1 or bucket_bytes < 2 * min_bytes:
        raise InvalidSettings(
            "min_bytes must be positive, and a bucket must hold two such strings"
        )
    texts = select_keyed_texts(documents).select(
        "doc_id", "row_key", F.col("text").cast("binary").alias("bytes")
    )
    search = _RepeatedWindowSearch(
        min_bytes, min(INITIAL_ANCHOR_BYTES, (min_bytes + 1) // 2), bucket_bytes
    )
    with scratch_tables(documents.sparkSession, "repeated-strings") as scratch:
        repeated_ranges = search.repeated_ranges(
            _to_weighted_texts(texts, scratch), scratch
        )
        spans = stage(
            merge_spans(repeated_ranges.withColumnRenamed("key", "row_key")),
            "byte-spans",
        )

    raw_bytes = F.col("bytes")
    removed_spans = F.col("spans")
    parts = let(
        raw_bytes,
        lambda data: slice_uncovered_ranges(
            removed_spans, F.length(data), partial(_slice_bytes, data)
        ),
    )
    return with_spans(texts, spans).select(
        "doc_id",
        F.length(raw_bytes).cast("long").alias("n_bytes"),
        covered_length(removed_spans).alias("n_removed"),
        removed_spans,
        # Casting between binary and string preserves the underlying bytes.
        F.array_join(parts.cast("array<string>"), "").cast("binary").alias("kept"),
    )
