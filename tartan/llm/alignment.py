"""Token alignment between two tokenizers over a corpus, for distillation between models with different vocabularies.

A text that fits in one chunk is aligned without a shuffle. A longer one is split into byte ranges that are
distributed across all tasks. Each range yields a `Fragment`, and a tree reduction merges the fragments in order.

The last A token and the last B token of a group end at the same byte and form a *link*. One of the two is therefore a
suffix of the other, so the vocabularies bound the number of distinct id pairs, regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tartan.errors import InvalidSettings
from tartan.llm.corpus import (
    ID_COMPRESSION_SETTINGS,
    WorkerResourcePool,
    ScratchStorage,
    BroadcastModel,
    scratch_tables,
    get_shuffle_partitions,
)
from tartan.llm.fragments import (
    MISMATCH_CODE,
    TokenAligner,
    Fragment,
    group_bounds,
    split_groups,
)
from tartan.llm.text import (
    to_binary,
    from_binary,
    lengths_to_offsets,
    owners,
    concat_ranges,
    runs_of,
)
from tartan.session import session_settings
from tartan.storage import stage

STREAM_SCHEMA = "doc_id bigint, stream binary, long_text string"
CHUNK_POSITION_FIELDS = {
    "row": pa.int64(),
    "doc_id": pa.int64(),
    "chunk": pa.int64(),
    "n_chunks": pa.int64(),
}
CHUNK_SCHEMA = pa.schema(
    CHUNK_POSITION_FIELDS
    | {"excerpt": pa.string(), "low": pa.int64(), "high": pa.int64()}
)
FRAGMENT_SCHEMA = pa.schema(
    CHUNK_POSITION_FIELDS
    | dict.fromkeys(["prefix", "closed", "suffix"], pa.binary())
    | {"is_faithful": pa.bool_()}
)
GROUP_SCHEMA = (
    "doc_id bigint, group bigint, end bigint, a_ids array<int>, b_ids array<int>"
)
STATISTIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
RUN_BYTES = 2 << 20
# A stream is up to eight times the size of its text, and a task holds several copies of a batch: in the Parquet reader,
# off-heap, and in Python. Arrow batches are capped just below 2 * RUN_BYTES to avoid a tiny third slice.
SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4000000",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    # Row groups and pages are written and read in full, and their size is only checked every N rows.
    "parquet.block.size": str(4 << 20),
    "parquet.page.size": str(1 << 18),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "16",
}


def _extract_links(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each group's link, packed as `b_id << 32 | a_id`, and the group's bounds in the stream."""
    a_stops, b_stops = group_bounds(codes)
    return (
        (codes.take(b_stops - 1) >> 1).astype(np.int64) << 32
        | codes.take(a_stops - 1) >> 1,
        a_stops,
        b_stops,
    )


def _count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pairs = np.empty(0, dtype=np.int64)
    counts = np.empty(0, dtype=np.int64)
    for streams in (
        batch["stream"][run]
        for batch in batches
        for run in runs_of(batch["stream"], RUN_BYTES)
    ):
        new_pairs, new_counts = pc.value_counts(
            _extract_links(from_binary(streams)[0])[0]
        ).flatten()
        pairs, inverse = np.unique(np.append(pairs, new_pairs), return_inverse=True)
        counts = np.bincount(inverse, np.append(counts, new_counts), len(pairs)).astype(
            np.int64
        )
    a_ids = (pairs & 0xFFFFFFFF).astype(np.int32)
    b_ids = (pairs >> 32).astype(np.int32)
    yield pa.record_batch({"a_id": a_ids, "b_id": b_ids, "count": counts})


class _LinkCountTable:
    """Lookup table of corpus-wide link counts."""

    def __init__(self, counts: pa.Table):
        a_ids, b_ids, self._counts = (
            counts[name].to_numpy().astype(np.int64)
            for name in ("a_id", "b_id", "count")
        )
        self._pairs = b_ids << 32 | a_ids
        self._is_best = counts["is_best"].to_numpy()

    def statistics(self, streams: pa.Array) -> pa.Array:
        """Compute the `STATISTIC_COLUMNS` for each stream."""
        codes, offsets = from_binary(streams)
        pairs, a_stops, b_stops = _extract_links(codes)
        indices = pc.index_in(pairs, pa.array(self._pairs)).to_numpy()
        group_offsets = np.searchsorted(a_stops, offsets)
        n_b, n_best, count_sum = (
            np.diff(lengths_to_offsets(per_link)[group_offsets])
            for per_link in (
                b_stops - a_stops,
                self._is_best.take(indices),
                self._counts.take(indices),
            )
        )
        n_groups = np.diff(group_offsets)
        columns = np.diff(offsets) - n_b, n_b, n_groups, n_groups, n_best, count_sum
        return pa.StructArray.from_arrays(columns, STATISTIC_COLUMNS)


@dataclass(frozen=True)
class Alignment:
    """An aligned corpus, backed by materialized tables.

    `streams` has one row per document: doc_id and its `stream`, in the `fragments` format as little-endian unsigned
    32-bit integers. `link_counts` has one row per linked pair: a_id, b_id, count, and `is_best`, true if no A id
    is linked to that B id more often. The best pairs form a translation table from B to A.

    `groups` and `statistics` are lazy. Evaluate them with `SMALL_BATCH_SETTINGS` to keep task memory low.
    """

    streams: DataFrame
    link_counts: DataFrame
    aligners: WorkerResourcePool

    def groups(self) -> DataFrame:
        """Return one row per group: doc_id, group (zero-based), end (byte offset in the text), a_ids and b_ids."""
        return self.streams.mapInArrow(
            partial(_explode_groups, aligners=self.aligners), GROUP_SCHEMA
        )

    def statistics(self) -> Column:
        """Return a struct column for `streams` that measures how typical each document's alignment is.

        Its fields are the token counts n_a and n_b; n_groups and n_links; n_best, the number of links that are best
        pairs; and count_sum, the sum of the corpus-wide counts of the document's links.
        """
        count_table = BroadcastModel(
            self.streams.sparkSession, _LinkCountTable(self.link_counts.toArrow())
        )

        def describe(streams: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    count_table.value.statistics(streams[run])
                    for run in runs_of(streams, RUN_BYTES)
                ]
            )

        return F.arrow_udf(
            describe, ", ".join(f"{name} bigint" for name in STATISTIC_COLUMNS)
        )("stream")


def _explode_groups(
    batches: Iterator[pa.RecordBatch], aligners: WorkerResourcePool
) -> Iterator[pa.RecordBatch]:
    for rows in (batch[run] for batch in batches for run in runs_of(batch["stream"])):
        codes, offsets = from_binary(rows["stream"])
        with aligners.borrowed() as aligner:
            a_stops, _ = group_bounds(codes)
            ends = np.append(0, aligner.token_ends(codes)[a_stops - 1])
        group_offsets = np.searchsorted(a_stops, offsets)
        row_idx, (a_ids, b_ids) = owners(group_offsets), split_groups(codes)
        group_idx = np.arange(len(row_idx)) - group_offsets[row_idx]
        relative_ends = ends[1:] - ends[group_offsets[row_idx]] - 1
        columns = rows["doc_id"].take(row_idx), group_idx, relative_ends, a_ids, b_ids
        yield pa.record_batch(
            dict(zip(("doc_id", "group", "end", "a_ids", "b_ids"), columns))
        )


def _align_short_texts(
    batches: Iterator[pa.RecordBatch], aligners: WorkerResourcePool, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Align single-chunk texts, which need no fragment merging. Pass longer texts through as `long_text`."""
    for rows in (
        batch[run] for batch in batches for run in runs_of(batch["text"], RUN_BYTES)
    ):
        is_long, row_idx = pc.binary_length(
            rows["text"]
        ).to_numpy() > chunk_bytes, np.arange(len(rows))
        # Arrow's if_else produces corrupt offsets when given a sliced string array and a scalar.
        short_texts, long_texts = (
            rows["text"].take(pa.array(row_idx, mask=mask))
            for mask in (is_long, ~is_long)
        )
        with aligners.borrowed() as aligner:
            codes, offsets = aligner.align(short_texts)
        if len(mismatches := np.flatnonzero(codes == MISMATCH_CODE)):
            lengths = np.diff(offsets)
            lengths[np.searchsorted(offsets, mismatches, "right") - 1] = 0
            codes = codes[concat_ranges(offsets[:-1], lengths)]
            offsets = lengths_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"],
                "stream": to_binary(codes, offsets),
                "long_text": long_texts,
            }
        )


def _split_into_chunks(
    batches: Iterator[pa.RecordBatch], aligners: WorkerResourcePool, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_id, doc_id, text in zip(
            batch["row"].to_pylist(), batch["doc_id"].to_pylist(), batch["long_text"]
        ):
            with aligners.borrowed() as aligner:
                chunks = list(
                    aligner.chunks(text.as_buffer().to_pybytes(), chunk_bytes)
                )
            records = [
                (row_id, doc_id, chunk_idx, len(chunks), *chunk)
                for chunk_idx, chunk in enumerate(chunks)
            ]
            yield pa.record_batch(list(zip(*records)), schema=CHUNK_SCHEMA)


def _align_chunks(
    batches: Iterator[pa.RecordBatch], aligners: WorkerResourcePool
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[run] for batch in batches for run in runs_of(batch["excerpt"], RUN_BYTES)
    ):
        with aligners.borrowed() as aligner:
            codes, offsets = aligner.align(rows["excerpt"])
            bounds = rows["low"].to_pylist(), rows["high"].to_pylist()
            fragments = list(
                map(aligner.fragment, np.split(codes, offsets[1:-1]), *bounds)
            )
        positions = rows.select(list(CHUNK_POSITION_FIELDS)).to_pylist()
        yield pa.RecordBatch.from_pylist(
            [
                position | vars(fragment)
                for position, fragment in zip(positions, fragments)
            ],
            FRAGMENT_SCHEMA,
        )


def _merge_sibling_fragments(siblings: pa.Table, fan_in: int) -> pa.Table:
    rows = siblings.sort_by("chunk").to_pylist()
    fragments = (
        Fragment(row["prefix"], row["closed"], row["suffix"], row["is_faithful"])
        for row in rows
    )
    position = {
        "chunk": rows[0]["parent"],
        "n_chunks": -(-rows[0]["n_chunks"] // fan_in),
    }
    return pa.Table.from_pylist(
        [rows[0] | position | vars(sum(fragments, Fragment()))], FRAGMENT_SCHEMA
    )


def _tree_reduce_fragments(
    fragments: DataFrame, fan_in: int, scratch: ScratchStorage
) -> DataFrame:
    """Merge up to `fan_in` adjacent fragments at a time, level by level, until each document has a single fragment."""
    level = scratch.stage(fragments, "fragments")
    completed = level.where("n_chunks = 1")
    while not (pending := level.where("n_chunks > 1")).isEmpty():
        siblings = pending.withColumn(
            "parent", F.expr(f"chunk DIV {fan_in:d}")
        ).groupBy("row", "parent")
        level = scratch.stage(
            siblings.applyInArrow(
                lambda rows: _merge_sibling_fragments(rows, fan_in), level.schema
            ),
            "fragments",
        )
        completed = completed.union(level.where("n_chunks = 1"))
    return completed.selectExpr(
        "doc_id", "IF(is_faithful, concat(prefix, closed), X'') AS stream"
    )


def align_tokenizers(
    documents: DataFrame,
    a_path: str,
    b_path: str,
    chunk_bytes: int = 1 << 16,
    fan_in: int = 16,
) -> Alignment:
    """Align a byte-level BPE vocabulary at `a_path` with a SentencePiece model at `b_path` over `documents`.

    Each text is prefixed with a space, and special token strings are treated as plain text. A text gets an empty
    stream if it is null or empty, or if either tokenizer fails to round-trip it byte for byte (e.g. it contains U+2581
    or is invalid UTF-8). Every row counts as a document, including duplicates and rows with a null id. Other columns
    are ignored, and empty input produces empty tables. All pairs tied for the highest count of a B id are marked best.

    Texts larger than `chunk_bytes` are tokenized across multiple tasks. A task that splits or reassembles one holds
    only its bytes and its stream. Neither `chunk_bytes` nor the tree reduction's `fan_in` affects the results.
    """
    if chunk_bytes < 1 or fan_in < 2:
        raise InvalidSettings(
            "a chunk must have a byte or more, and the tree must join two or more at a time"
        )
    spark = documents.sparkSession
    build_aligner = partial(
        TokenAligner, Path(a_path).read_text("utf-8"), Path(b_path).read_bytes()
    )
    # Build an aligner on the driver to reject unsupported tokenizers before any task starts.
    build_aligner()
    aligners = WorkerResourcePool(spark, build_aligner)
    options = {"aligners": aligners, "chunk_bytes": chunk_bytes}
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.expr("IF(text <> '' AND is_valid_utf8(text), ' ' || text, '') AS text"),
    )
    with session_settings(
        spark, ID_COMPRESSION_SETTINGS | SMALL_BATCH_SETTINGS
    ), scratch_tables(spark, "alignment") as scratch:
        aligned = texts.mapInArrow(
            partial(_align_short_texts, **options), STREAM_SCHEMA
        )
        aligned = stage(
            aligned.withColumn("row", F.monotonically_increasing_id()), "aligned-texts"
        )
        long_texts = aligned.where("long_text IS NOT NULL").drop("stream")
        chunks = long_texts.mapInArrow(
            partial(_split_into_chunks, **options), from_arrow_schema(CHUNK_SCHEMA)
        )
        chunks = chunks.repartition(get_shuffle_partitions(spark), "row", "chunk")
        fragments = chunks.mapInArrow(
            partial(_align_chunks, aligners=aligners),
            from_arrow_schema(FRAGMENT_SCHEMA),
        )
        streams = aligned.where("long_text IS NULL").select("doc_id", "stream")
        streams = streams.union(
            stage(
                _tree_reduce_fragments(fragments, fan_in, scratch), "aligned-long-texts"
            )
        )

        counts = streams.select("stream").mapInArrow(
            _count_links, "a_id int, b_id int, count bigint"
        )
        counts = counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
        counts = counts.withColumn(
            "is_best", F.expr("count = max(count) OVER (PARTITION BY b_id)")
        )
        return Alignment(streams, stage(counts, "link-counts"), aligners)
