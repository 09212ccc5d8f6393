"""Write a corpus as bit-packed token ids and read documents back with random access.

The output folder contains `tokens/`, with one file per shard in the `bit_packing` format, and `index`, a Parquet table
with one row per document. Each task attempt writes to a unique file name, and the index is the source of truth for
which files are valid. A failed or retried task can therefore leave an orphan file, but cannot corrupt the output.
"""

import os
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tartan.errors import InvalidSettings, StateConflict
from tartan.frames import broadcast_if_small
from tartan.llm.bit_packing import TokenReader, TokenWriter, min_bit_width
from tartan.llm.corpus import (
    WorkerResourcePool,
    scratch_tables,
    get_shuffle_partitions,
    text_or_empty,
    select_keyed_texts,
)
from tartan.llm.text import is_run_start, lengths_to_offsets, runs_of
from tartan.llm.tokenizing import Encoder
from tartan.storage import list_names, get_qualified_uri

DOCUMENT_INDEX_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, shard int, file string, position bigint"
ENCODE_CHUNK_BYTES = 2 << 20
# Documents that start in the same range of this many tokens are read together.
TOKENS_PER_READ = 1 << 18


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    encoders: WorkerResourcePool,
    bit_width: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Write one token file per run of partition rows with the same `shard`, and yield each document's location."""

    def iter_shard_chunks() -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in runs_of(batch["text"], ENCODE_CHUNK_BYTES)
        ):
            run_starts = np.flatnonzero(
                is_run_start(chunk["shard"].to_numpy())
            ).tolist()
            yield from (
                chunk[start:stop] for start, stop in pairwise([*run_starts, len(chunk)])
            )

    file_system, folder = _resolve_filesystem(uri)
    for shard, shard_chunks in groupby(
        iter_shard_chunks(), lambda chunk: chunk["shard"][0].as_py()
    ):
        file_name = f"shard-{shard:06d}-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.bin"
        file_system.create_dir(folder)
        with file_system.open_output_stream(
            f"{folder}/{file_name}"
        ) as file, encoders.borrowed() as encoder:
            writer = TokenWriter(file, bit_width)
            for chunk in shard_chunks:
                ids, offsets = encoder.encode(chunk["text"])
                lengths = np.diff(offsets) + 1
                locations = {
                    "file": pa.repeat(file_name, len(chunk)),
                    "position": writer.n_ids + lengths_to_offsets(lengths)[:-1],
                }
                writer.append(np.insert(ids, offsets[1:], end_id))
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "n_tokens": lengths,
                        "shard": chunk["shard"],
                        **locations,
                    }
                )
            writer.finish()


def write_tokens(
    documents_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int = 0,
    sort_by_id: bool = True,
    shard: Column | None = None,
) -> DataFrame:
    """Tokenize each document, append `end_id`, and write the ids at the minimum bit width for the vocabulary.

    Documents are sorted by ascending doc_id; `sort_by_id=False` keeps the input order and avoids a shuffle. Each
    partition becomes a shard, unless `shard` supplies shard numbers for unsorted rows already grouped by shard.
    `folder` must be on a file system accessible to both Spark and PyArrow, and must not already contain an index.
    Returns the index: doc_id, start (the global token offset), n_tokens, shard, file and position.

    Null or empty text produces only the end id. Invalid UTF-8 bytes are encoded as U+FFFD. Null doc_ids sort first.
    Rows are not deduplicated; texts that share a doc_id are ordered by hash. Empty input produces an empty index
    and no token files. A task must fit the ids of its longest document in memory. Other columns are ignored.
    """
    spark = documents_df.sparkSession
    if not 0 <= end_id < 1 << 31:
        raise InvalidSettings(
            "the end id must be a 32-bit integer that is not negative"
        )
    if list_names(spark, f"{folder}/index"):
        raise StateConflict(f"{folder} already holds token files")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    bit_width = min_bit_width(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    encoders = WorkerResourcePool(spark, partial(Encoder, tokenizer_json))
    uri = get_qualified_uri(spark, f"{folder}/tokens")

    texts_df = documents_df
    if sort_by_id:
        # Include the source partition id so that duplicates of one row can be split across range partitions.
        texts_df = select_keyed_texts(documents_df).withColumn(
            "origin", F.spark_partition_id()
        )
        texts_df = texts_df.repartitionByRange(
            get_shuffle_partitions(spark), "row_key", "origin"
        ).sortWithinPartitions("row_key")
    shard = (
        (F.spark_partition_id() if shard is None else shard).cast("int").alias("shard")
    )
    texts_df = texts_df.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
        shard,
    )
    written_df = texts_df.mapInArrow(
        lambda batches: _write_shards(batches, uri, encoders, bit_width, end_id),
        "doc_id bigint, n_tokens bigint, shard int, file string, position bigint",
    )
    with scratch_tables(spark, "token-places") as scratch:
        locations_df = scratch.stage(written_df, "places")
        shards_df = locations_df.groupBy("shard", "file").agg(
            F.sum("n_tokens").alias("n_ids")
        )
        shard_offset = F.sum("n_ids").over(Window.orderBy("shard", "file")) - F.col(
            "n_ids"
        )
        shards_df = scratch.stage(
            shards_df.select("file", shard_offset.alias("ids_before")), "shards"
        )
        index_df = locations_df.join(
            broadcast_if_small(shards_df, 8 * shards_df.count()), "file"
        )
        index_df = index_df.selectExpr(
            "doc_id",
            "ids_before + position AS start",
            "n_tokens",
            "shard",
            "file",
            "position",
        )
        index_df.write.mode("append").parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the document index from a folder written by `write_tokens`."""
    return spark.read.schema(DOCUMENT_INDEX_SCHEMA).parquet(f"{folder}/index")


def _read_documents(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Load `ids` for sorted index rows, coalescing contiguous documents into a single read."""
    file_system, folder = _resolve_filesystem(uri)
    for batch in batches:
        doc_starts = batch["start"].to_numpy()
        lengths = batch["n_tokens"].to_numpy()
        offsets = lengths_to_offsets(lengths)
        file_ids = batch["file"].dictionary_encode().indices.to_numpy()
        run_starts = np.flatnonzero(
            is_run_start(file_ids)
            | is_run_start(doc_starts // TOKENS_PER_READ)
            | is_run_start(doc_starts - offsets[:-1])
        ).tolist()
        for start, stop in zip(run_starts, [*run_starts[1:], len(batch)]):
            chunk = batch[start:stop]
            chunk_offsets = offsets[start : stop + 1] - offsets[start]
            with file_system.open_input_file(f"{folder}/{chunk['file'][0]}") as file:
                ids = TokenReader(file).read(
                    chunk["position"][0].as_py(), int(chunk_offsets[-1])
                )
            id_lists = pa.ListArray.from_arrays(
                chunk_offsets.astype(np.int32), ids.view(np.int32)
            )
            yield chunk.select(["doc_id", "start"]).append_column("ids", id_lists)


def read_tokens(
    index_df: DataFrame,
    folder: str,
    transform: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
    schema: str = "doc_id bigint, start bigint, ids array<int>",
) -> DataFrame:
    """Return doc_id, start and `ids` for each row of `index_df`, which may be any subset of the folder's index.

    `transform` maps each Arrow batch of these columns to a batch matching `schema`. It runs in the worker that reads
    the files, which avoids a round trip through the JVM when only values derived from the ids are needed.
    """
    spark = index_df.sparkSession
    uri = get_qualified_uri(spark, f"{folder}/tokens")
    partitioned_df = index_df.repartition(
        get_shuffle_partitions(spark), F.expr(f"start DIV {TOKENS_PER_READ}")
    ).sortWithinPartitions("start")
    return partitioned_df.mapInArrow(
        lambda batches: map(transform, _read_documents(batches, uri)), schema
    )
