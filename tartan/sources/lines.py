"""Read text files into a DataFrame of numbered lines: line_id, file_name, line_no, raw_text.

Large files are read as parallel input splits and parsed during the scan. Per-split row counts are then used to convert
task-local row indexes into line numbers. This avoids copying or shuffling the text, or reading a whole file in one task.

Unsplittable compressed files are the exception. A single task must decompress each one, but it only numbers the lines
before they are repartitioned, so parsing and all downstream work use every core.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tartan.frames import broadcast_if_small, cached, ensure_parallelism

UNSPLITTABLE_FILE_PATTERN = r"\.(gz|deflate|lz4|snappy|zst|zstd)$"
# Approximate compression ratio of numeric text files, and the number of lines per chunk when repartitioning them.
UNPACKED_RATIO, DEALT_LINES = 4, 256

LineSource = str | DataFrame
Parser = Callable[[DataFrame], DataFrame]
"""Derives columns from `raw_text`, keeping every row and all other columns."""


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file path, file name and split offset."""
    return text_df.selectExpr(
        "_metadata.file_path AS file_path",
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS raw_text",
    )


@contextmanager
def numbered_lines(
    lines: DataFrame, parse: Parser, crowded: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Parse lines from `with_file_metadata`, cache them within the context, and add `line_no` and `line_id`.

    Both are 1-based: `line_no` restarts in each file, and `line_id` runs across all files in path order. They are
    derived from an offset table with one row per split, which is shuffle-joined by split if too large to broadcast.
    `crowded` holds lines from additional, unsplittable files, which are repartitioned across all tasks before parsing.
    """
    # `slot` holds the partition ID in its upper bits and the row index within the partition in its lower 33 bits.
    indexed_df = lines.withColumn("slot", F.monotonically_increasing_id())
    if crowded is not None:
        spark = lines.sparkSession
        n_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        unsplittable_df = crowded.withColumn("slot", F.monotonically_increasing_id())
        indexed_df = indexed_df.union(
            unsplittable_df.repartition(n_partitions, F.expr(f"slot DIV {DEALT_LINES}"))
        )
    indexed_df = parse(indexed_df)
    join_keys = {
        "task": F.shiftright("slot", 33),
        "split": F.xxhash64("file_path", "split_start"),
    }
    with cached(indexed_df):
        sizes = indexed_df.groupBy("file_path", "split_start").agg(
            F.max("slot").alias("slot"), F.count("*").alias("size")
        )
        offsets = sizes.withColumns(join_keys).selectExpr(
            *join_keys,
            "sum(size) OVER (ORDER BY file_path, split_start) - slot AS id_shift",
            "sum(size) OVER (PARTITION BY file_path ORDER BY split_start) - slot AS no_shift",
        )
        with cached(offsets):
            joined = indexed_df.withColumns(join_keys).join(
                broadcast_if_small(offsets, 4 * offsets.count()), list(join_keys)
            )
            yield joined.selectExpr(
                "slot + id_shift AS line_id",
                "file_name",
                "slot + no_shift AS line_no",
                "* EXCEPT (file_name, split_start, slot, task, split, id_shift, no_shift)",
            )


def _separate_oversized_files(text_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Return the lines that are already well partitioned, and the lines of oversized files (None if there are none).

    An unsplittable file is oversized if it decompresses to more than one split, or if the scan would leave most cores
    idle. The filters use only file metadata, so each file is scanned by just one of the two DataFrames.
    """
    spark = text_df.sparkSession
    is_oversized = F.col("_metadata.file_name").rlike(UNSPLITTABLE_FILE_PATTERN)
    if not text_df.filter(is_oversized).isEmpty():
        if 2 * text_df.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism:
            split_bytes = (
                spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
            )
            is_oversized &= F.col("_metadata.file_size") > split_bytes // UNPACKED_RATIO
        if not (oversized_df := text_df.filter(is_oversized)).isEmpty():
            return with_file_metadata(
                text_df.filter(~is_oversized)
            ), with_file_metadata(oversized_df)
    return with_file_metadata(text_df), None


@contextmanager
def parsed_lines(
    spark: SparkSession, source: LineSource, parse: Parser
) -> Iterator[DataFrame]:
    """Parse the lines of a file, folder, glob or DataFrame once, and cache them within the context."""
    if isinstance(source, str):
        regular_df, oversized_df = _separate_oversized_files(spark.read.text(source))
        with numbered_lines(regular_df, parse, oversized_df) as lines:
            yield lines.drop("file_path")
    else:
        with cached(parse(ensure_parallelism(source))) as lines:
            yield lines


def read_raw_lines(spark: SparkSession, source: LineSource) -> DataFrame:
    """Return only the `raw_text` of each line."""
    return (
        spark.read.text(source).toDF("raw_text")
        if isinstance(source, str)
        else source.select("raw_text")
    )
