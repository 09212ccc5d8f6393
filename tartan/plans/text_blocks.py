"""Co-cluster raw texts against their full vocabulary to find which document clusters use which word clusters."""

import logging
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tartan.frames import dataframe_from_columns, ensure_parallelism
from tartan.functions.vectors import lookup
from tartan.storage import published, scratch_folder, write_json
from tartan.training.settings import DEFAULT_SEED
from tartan.training.two_sided import TwoSidedFit, fit_two_sided

log = logging.getLogger(__name__)

WORD = r"\p{L}+"
NEITHER_LETTER_NOR_SPACE = r"[^\p{L} ]+"
# Approximate size in bytes of each chunk in which a task counts words. A text is never split across chunks.
RUN_BYTES = 1 << 20
BLOCKS_SCHEMA = "document_cluster int, word_cluster int, n_documents bigint, n_words bigint, mean double"


def _count_words_per_text(texts_df: DataFrame) -> DataFrame:
    """Compute the document-term cells of each (row, text) record independently, without a shuffle."""

    def count_chunk_words(chunk: pa.RecordBatch) -> pa.RecordBatch:
        tokens = pc.split_pattern(chunk["words"], " ")
        is_word = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_word).dictionary_encode()
        row_indices = np.repeat(np.arange(len(chunk)), tokens.value_lengths())[
            np.asarray(is_word)
        ]
        packed_keys, counts = np.unique(
            row_indices << 32 | words.indices.to_numpy(), return_counts=True
        )
        keys = chunk["row"].take(packed_keys >> 32), words.dictionary.take(
            packed_keys & 0xFFFFFFFF
        )
        values = np.sqrt(counts / np.bincount(row_indices)[packed_keys >> 32])
        return pa.record_batch(
            [*keys, counts, values], names=["row", "col", "count", "value"]
        )

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, chunk_starts = np.unique(
                np.cumsum(pc.binary_length(batch["words"])) // RUN_BYTES,
                return_index=True,
            )
            yield from (
                count_chunk_words(batch[start:stop])
                for start, stop in pairwise([*chunk_starts.tolist(), len(batch)])
            )

    normalized_text = F.lower(
        F.regexp_replace(F.make_valid_utf8("text"), NEITHER_LETTER_NOR_SPACE, " ")
    ).alias("words")
    schema = StructType(
        [
            texts_df.schema["row"],
            *StructType.fromDDL("col string, count bigint, value double"),
        ]
    )
    return texts_df.select("row", normalized_text).mapInArrow(count_words, schema)


def build_document_term_matrix(documents: DataFrame) -> DataFrame:
    """Return the `count` and square root of relative frequency (`value`) per doc_id (`row`) and word (`col`).

    A word is a lowercased sequence of letters. Each matrix row has unit L2 norm, so long and short documents are
    weighted equally. Only the cells of texts with duplicate ids are shuffled.
    """
    texts_df = documents.selectExpr("doc_id AS row", "text").dropna()
    duplicate_ids_df = (
        documents.selectExpr("doc_id AS row")
        .dropna()
        .groupBy("row")
        .count()
        .filter("count > 1")
    )
    if duplicate_ids_df.isEmpty():
        return _count_words_per_text(ensure_parallelism(texts_df))
    complete_cells_df, partial_cells_df = (
        _count_words_per_text(
            ensure_parallelism(texts_df).join(duplicate_ids_df, "row", how)
        )
        for how in ("anti", "semi")
    )
    counts_df = partial_cells_df.groupBy("row", "col").agg(
        F.sum("count").alias("count")
    )
    return complete_cells_df.union(
        counts_df.withColumn(
            "value", F.expr("sqrt(count / sum(count) OVER (PARTITION BY row))")
        )
    )


def _build_blocks_table(spark: SparkSession, fit: TwoSidedFit) -> DataFrame:
    row_clusters, col_clusters = np.indices(fit.means.shape).reshape(2, -1)
    sizes = fit.rows.sizes[row_clusters], fit.columns.sizes[col_clusters]
    return dataframe_from_columns(
        spark, BLOCKS_SCHEMA, row_clusters, col_clusters, *sizes, fit.means.ravel()
    )


def cocluster_texts(
    documents: DataFrame,
    output: str,
    n_document_clusters: int = 10,
    n_word_clusters: int = 10,
    seed: int = DEFAULT_SEED,
) -> dict:
    """Co-cluster `documents` (doc_id, text) and their words, with no frequency cutoff, and return the report.

    Writes `documents` (doc_id, n_occurrences, cluster), `words` (word, n_occurrences, cluster), `blocks` and
    `report.json` to `output`, replacing any previous run's results as a unit. Rows with a null id or no words are
    skipped and counted. Identical texts are not deduplicated, and rows with the same id are merged into one document.
    """
    spark = documents.sparkSession
    with published(spark, output) as staging_dir, scratch_folder(
        spark, "word-cells"
    ) as scratch_dir:
        cells_df = build_document_term_matrix(documents)
        cells_df.write.parquet(f"{scratch_dir}/cells")
        cells_df = spark.read.schema(cells_df.schema).parquet(f"{scratch_dir}/cells")
        fit = fit_two_sided(cells_df, n_document_clusters, n_word_clusters, seed)
        for axis, table_name, id_col in (
            (fit.rows, "documents", "doc_id"),
            (fit.columns, "words", "word"),
        ):
            counts_df = cells_df.groupBy(axis.name).agg(
                F.sum("count").alias("n_occurrences")
            )
            labeled_df = counts_df.join(axis.labels.hint("shuffle_hash"), axis.name)
            labeled_df.withColumnRenamed(axis.name, id_col).write.parquet(
                f"{staging_dir}/{table_name}"
            )
        _build_blocks_table(spark, fit).coalesce(1).write.parquet(
            f"{staging_dir}/blocks"
        )
        is_valid = (F.col("doc_id").isNotNull() & F.col("text").rlike(WORD)).eqNullSafe(
            True
        )
        report = {
            "n_documents": int(fit.rows.sizes.sum()),
            "n_words": int(fit.columns.sizes.sum()),
            "n_left_out": documents.filter(~is_valid).count(),
            "squared_errors": fit.errors,
            "total_error": fit.total_error,
        }
        write_json(spark, f"{staging_dir}/report.json", report)
    log.info("%s: %s", output, report)
    return report


def read_cluster_members(spark: SparkSession, output: str) -> DataFrame:
    """Read stored document and word assignments: axis, member, n_occurrences, cluster and its `block_means`."""
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{output}/blocks").toArrow()
    row_clusters, col_clusters = (
        blocks[name].to_numpy() for name in ("document_cluster", "word_cluster")
    )
    means = np.zeros((row_clusters.max() + 1, col_clusters.max() + 1))
    means[row_clusters, col_clusters] = blocks["mean"]
    documents_df, words_df = (
        spark.read.parquet(f"{output}/{axis}s")
        .selectExpr(
            f"'{axis}' AS axis",
            f"string({id_col}) AS member",
            "n_occurrences",
            "cluster",
        )
        .withColumn("block_means", lookup(axis_means, "array<double>", "cluster"))
        for axis, id_col, axis_means in (
            ("document", "doc_id", means),
            ("word", "word", means.T),
        )
    )
    return documents_df.union(words_df)
