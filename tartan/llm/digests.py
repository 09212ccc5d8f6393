"""Checksums for results that are too large to compare row by row across runs or systems."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tartan.llm.text import from_binary, runs_of, text_bytes

# The separator after an id, indexed by whether the next token switches side (high bit) and this token's side (low bit).
SEPARATORS = ",,|;"
BLOCK_IDS = 4096


class _StreamSerializer:
    """Serializes aligned token streams using a lookup table of (id, separator) strings that grows on demand."""

    def __init__(self):
        self._table = pa.array([], pa.string())

    def digests(self, streams: pa.Array) -> Iterator[str]:
        """Yield the digest of each stream."""
        codes, offsets = from_binary(streams)
        if 2 * (n_codes := int(codes.max(initial=0)) + 2) > len(self._table):
            indices = np.arange(4 * n_codes)
            ids = pa.array(indices >> 2).cast(pa.string())
            separators = pa.array(SEPARATORS).take(indices & 3)
            self._table = pc.binary_join_element_wise(ids, separators, "")
        sides = codes & 1
        indices = (
            codes >> 1 << 2
            | (sides ^ np.append(sides[1:], np.uint32(0))[: len(sides)]) << 1
            | sides
        )
        data, byte_offsets = text_bytes(self._table.take(indices))
        bounds = byte_offsets[offsets].tolist()
        for start, stop in zip(bounds, bounds[1:]):
            yield (
                hashlib.sha256(data[start : stop - 1]).hexdigest()
                if stop > start
                else ""
            )


def stream_digest() -> Column:
    """Return the hex SHA-256 of an aligned `stream` serialized as "a1,a2|b1;a3|b2,b3", or "" for an empty stream."""
    serializer = _StreamSerializer()

    def digest(streams: pa.Array) -> pa.Array:
        return pa.array(
            [
                value
                for chunk in runs_of(streams)
                for value in serializer.digests(streams[chunk])
            ],
            pa.string(),
        )

    return F.arrow_udf(digest, "string")("stream")


def _hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (
        block
        for batch in batches
        for block in zip(batch["key"].to_pylist(), batch["ids"].to_pylist())
    )
    keys, digests = [], []
    for key, key_blocks in groupby(blocks, itemgetter(0)):
        hasher = hashlib.sha256(next(key_blocks)[1].encode())
        for _, ids in key_blocks:
            hasher.update(f",{ids}".encode())
        keys.append(key)
        digests.append(hasher.hexdigest())
        if len(keys) == BLOCK_IDS:
            yield pa.record_batch({"key": keys, "digest": digests})
            keys, digests = [], []
    if keys:
        yield pa.record_batch({"key": keys, "digest": digests})


def id_list_digests(df: DataFrame, key: str, id_col: str) -> DataFrame:
    """Compute a `digest` per binary `key`: the hex SHA-256 of its integer ids, sorted ascending and comma-separated.

    Ids are sorted and serialized in parallel, in blocks of bounded size. Hashing is sequential, so each key's blocks
    are then streamed through a single task, which never holds the full list in memory.
    """
    joined_ids = F.expr(
        f"array_join(CAST(sort_array(collect_list({id_col})) AS array<string>), ',') AS ids"
    )
    blocks = df.groupBy(
        F.col(key).alias("key"), F.expr(f"{id_col} DIV {BLOCK_IDS} AS block")
    ).agg(joined_ids)
    sorted_blocks = blocks.repartition("key").sortWithinPartitions("key", "block")
    return sorted_blocks.mapInArrow(
        _hash_blocks, "key binary, digest string"
    ).withColumnRenamed("key", key)
