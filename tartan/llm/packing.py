"""Pack documents into fixed-capacity training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with room for exactly g more tokens. Each piece is placed to minimise the sum
of N(g)^2 (Csirik, Johnson, Kenyon, Orlin, Shor and Weber 2006). This favours exact fits and otherwise keeps a variety
of gap sizes available, so that later pieces can fit exactly too.

Only piece lengths are shuffled. They are packed in shards of bounded size, and the pieces in each shard's least-filled
sequences are carried over and repacked in fewer shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tartan.errors import InvalidSettings
from tartan.frames import broadcast_if_small
from tartan.llm.corpus import (
    ID_COMPRESSION_SETTINGS,
    WorkerResourcePool,
    ScratchStorage,
    scratch_tables,
    get_shuffle_partitions,
    text_or_empty,
)
from tartan.llm.text import (
    to_binary,
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    runs_of,
)
from tartan.llm.tokenizing import Encoder
from tartan.session import session_settings
from tartan.storage import stage

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
SHARD_SCHEMA = "piece_id bigint, length bigint, shard bigint, number bigint, offset bigint, is_settled boolean"
ENCODE_RUN_BYTES = 4 << 20
MAX_CAPACITY = 1 << 20
# Maximum fraction of a shard's pieces carried over to the next round, so rounds shrink geometrically.
CARRYOVER_FRACTION = 0.125
# Sentinel costs larger than any change in the sum of squares: opening a new sequence is the last resort, and a gap
# size with no open sequence is never chosen.
NEW_SEQUENCE, NO_SEQUENCE = 1 << 29, 1 << 30


@dataclass(frozen=True)
class PackedDocuments:
    """Packed documents, stored as two tables with `piece_id` as the join key.

    `pieces` has doc_id, piece (index within the document), start (token offset in the document), length and `ids`,
    as little-endian uint32 values. `places` has sequence_id (consecutive from 0) and the offset within that sequence.
    """

    pieces: DataFrame
    places: DataFrame
    capacity: int

    def placed(self, pieces: DataFrame | None = None) -> DataFrame:
        """Join pieces to their placements. Pass a projection of `self.pieces` to avoid shuffling the token ids."""
        return (self.pieces if pieces is None else pieces).join(
            self.places.hint("shuffle_hash"), "piece_id"
        )

    def sequences(self, pad_id: int | None = None) -> DataFrame:
        """Return one row per sequence: sequence_id, `ids`, and the `doc_ids` and `offsets` of its pieces for masking.

        If `pad_id` is given, `ids` is padded to the capacity. `length` excludes padding.
        """
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "ids"))
        ).alias("parts")
        grouped = (
            self.placed()
            .groupBy("sequence_id")
            .agg(F.sum("length").alias("length"), sorted_pieces)
        )
        concatenated_ids = F.aggregate(
            "parts.ids",
            F.lit(b""),
            lambda acc, piece_tokens: F.concat(acc, piece_tokens),
        )
        ids = F.arrow_udf(_to_list_array, "array<int>")(concatenated_ids)
        if pad_id is not None:
            ids = F.concat(
                ids,
                F.array_repeat(
                    F.lit(pad_id), (self.capacity - F.col("length")).cast("int")
                ),
            )
        boundaries = F.col("parts.doc_id").alias("doc_ids"), F.col(
            "parts.offset"
        ).alias("offsets")
        return grouped.select("sequence_id", "length", ids.alias("ids"), *boundaries)


def _to_list_array(packed: pa.Array) -> pa.Array:
    ids, offsets = from_binary(packed)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.view(np.int32))


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return each piece's sequence index and offset.

    Ties are broken by tightest fit. A new sequence is opened only if no open one has room, because the unmodified
    algorithm would open a third more sequences when all pieces have the same length.
    """
    open_by_gap = [[] for _ in range(capacity)]
    # Change in the sum of squares from removing or adding a sequence at each gap size. Full sequences are closed.
    remove_cost = np.full(capacity + 1, NO_SEQUENCE, np.int32)
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost[capacity], add_cost[0] = NEW_SEQUENCE, 0

    def update_costs(gap: int) -> None:
        n_open = len(open_by_gap[gap])
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * n_open if n_open else NO_SEQUENCE
        ), 1 + 2 * n_open

    placements = np.empty((len(lengths), 2), dtype=np.int64)
    n_sequences = 0
    for piece, length in enumerate(lengths.tolist()):
        remaining = int((remove_cost[length:] + add_cost[:-length]).argmin())
        if (gap := remaining + length) == capacity:
            sequence = n_sequences
            n_sequences = n_sequences + 1
        else:
            sequence = open_by_gap[gap].pop()
            update_costs(gap)
        if remaining:
            open_by_gap[remaining].append(sequence)
            update_costs(remaining)
        placements[piece] = sequence, capacity - gap
    return placements[:, 0], placements[:, 1]


def _pack_shard(shard: pa.Table, capacity: int) -> pa.Table:
    """Pack pieces longest first and number sequences fullest first. The least-filled may be marked for carryover."""
    shard = shard.sort_by([("length", "descending"), ("piece_id", "ascending")])
    lengths = shard["length"].to_numpy()
    sequences, offsets = pack_sum_of_squares(lengths, capacity)
    fill_ranks = np.argsort(
        np.argsort(-np.bincount(sequences, lengths), kind="stable")
    )[sequences]
    suffix_counts = np.cumsum(np.bincount(fill_ranks)[::-1])[::-1]
    is_settled = (np.bincount(fill_ranks, lengths) == capacity) | (
        suffix_counts > CARRYOVER_FRACTION * len(lengths)
    )
    new_columns = {
        "number": fill_ranks,
        "offset": offsets,
        "is_settled": is_settled[fill_ranks],
    }
    return pa.table({name: shard[name] for name in shard.column_names} | new_columns)


def _run_packing_rounds(
    lengths: DataFrame, capacity: int, shard_pieces: int, scratch: ScratchStorage
) -> Iterator[DataFrame]:
    """Yield the placements finalised in each round. The last round packs all remaining pieces in a single shard."""
    first_shard, n_shards = 0, None
    while n_shards != 1:
        n_shards = max(1, math.ceil(lengths.count() / shard_pieces))
        # Assign sorted pieces round-robin so that all shards get the same length distribution.
        round_robin_index = F.monotonically_increasing_id() + F.hash(
            F.spark_partition_id()
        )
        sorted_pieces = lengths.sortWithinPartitions("length", "piece_id")
        sorted_pieces = sorted_pieces.withColumn(
            "shard", first_shard + F.pmod(round_robin_index, F.lit(n_shards))
        )
        shards = sorted_pieces.repartition(
            min(n_shards, get_shuffle_partitions(lengths.sparkSession)), "shard"
        ).groupBy("shard")
        packed = scratch.stage(
            shards.applyInArrow(lambda rows: _pack_shard(rows, capacity), SHARD_SCHEMA),
            "shards",
        )
        yield packed if n_shards == 1 else packed.filter("is_settled")
        first_shard = first_shard + n_shards
        lengths = packed.filter("NOT is_settled").select("piece_id", "length")


def pack_lengths(
    pieces: DataFrame, capacity: int, shard_pieces: int = 8192
) -> DataFrame:
    """Assign `pieces` to sequences, returning piece_id, sequence_id and offset.

    Each piece must have a unique piece_id and a length from 1 to `capacity`. A task packs about `shard_pieces` pieces
    at a time, in O(shard_pieces * capacity) time.
    """
    with scratch_tables(pieces.sparkSession, "packing") as scratch:
        packed = reduce(
            DataFrame.union,
            _run_packing_rounds(
                pieces.select("piece_id", "length"), capacity, shard_pieces, scratch
            ),
        )
        shard_sizes = packed.groupBy("shard").agg(
            F.expr("max(number) + 1 AS n_sequences")
        )
        shard_offsets = shard_sizes.selectExpr(
            "shard", "sum(n_sequences) OVER (ORDER BY shard) - n_sequences AS first_id"
        )
        shard_offsets = scratch.stage(shard_offsets, "first-ids")
        placements = packed.join(
            broadcast_if_small(shard_offsets, 2 * shard_offsets.count()), "shard"
        )
        return stage(
            placements.selectExpr(
                "piece_id", "first_id + number AS sequence_id", "offset"
            ),
            "packed-places",
        )


def _encode_and_split(
    batches: Iterator[pa.RecordBatch],
    encoders: WorkerResourcePool,
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[chunk_slice]
        for batch in batches
        for chunk_slice in runs_of(batch["text"], ENCODE_RUN_BYTES)
    ):
        with encoders.borrowed() as encoder:
            ids, offsets = encoder.encode(chunk["text"])
        n_tokens = np.diff(offsets) + 1
        n_pieces = -(-n_tokens // capacity)
        row_idx = np.repeat(np.arange(len(chunk)), n_pieces)
        piece_idx = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        lengths = np.minimum(n_tokens[row_idx] - piece_idx * capacity, capacity)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": piece_idx * capacity,
                "length": lengths,
                "ids": to_binary(
                    np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths)
                ),
            }
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    shard_pieces: int = 8192,
) -> PackedDocuments:
    """Tokenize each text once, append `end_id`, and bin-pack the documents into sequences of at most `capacity` tokens.

    Only documents longer than `capacity` are split, into full-sequence pieces and a remainder that is packed normally.
    Each document is tokenized in a single task, using memory proportional to its length.

    Null or empty text produces only `end_id`, and invalid UTF-8 is replaced with U+FFFD. All rows are packed, including
    duplicates and rows with null ids; pieces of equal length are placed in read order. Other columns are ignored, and
    empty input produces no sequences.
    """
    if not (
        1 <= capacity <= MAX_CAPACITY
        and 0 <= end_id < 1 << 31
        and 1 <= shard_pieces <= 1 << 24
    ):
        raise InvalidSettings(
            f"the capacity must be 1 to {MAX_CAPACITY}, the end id 0 to 2^31 - 1, and a shard 1 to 2^24 pieces"
        )
    spark = documents.sparkSession
    encoders = WorkerResourcePool(
        spark, partial(Encoder, Path(tokenizer_path).read_text(encoding="utf-8"))
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    pieces = texts.mapInArrow(
        partial(_encode_and_split, encoders=encoders, capacity=capacity, end_id=end_id),
        PIECE_SCHEMA,
    )
    with session_settings(spark, ID_COMPRESSION_SETTINGS):
        pieces = stage(
            pieces.withColumn("piece_id", F.monotonically_increasing_id()),
            "packed-pieces",
        )
    return PackedDocuments(
        pieces, pack_lengths(pieces, capacity, shard_pieces), capacity
    )
