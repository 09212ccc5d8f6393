"""Predefined corpus queries, each a function of (spark, data_dir), with equivalent SQL for some of them."""

import zlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tartan.llm.alignment import SMALL_BATCH_SETTINGS, Alignment, align_tokenizers
from tartan.llm.decontamination import contamination_report, find_leaks
from tartan.llm.digests import id_list_digests, stream_digest
from tartan.llm.exact_dedup import ExactDeduplicator
from tartan.llm.jaccard_join import near_duplicate_groups
from tartan.llm.language_id import train_language_identifier
from tartan.llm.licenses import scan_licenses
from tartan.llm.line_dedup import remove_repeated_lines
from tartan.llm.mixing import mix_sources
from tartan.llm.packing import pack_documents
from tartan.llm.prefix_trie import PrefixTrie, build_prefix_trie
from tartan.llm.quality import train_quality_model
from tartan.llm.substring_dedup import remove_repeated_strings
from tartan.llm.token_files import (
    read_index,
    read_tokens,
    get_tokenizer_path,
    write_tokens,
)
from tartan.session import session_settings
from tartan.storage import published, stage, new_work_folder

VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
JUNK, ABUSIVE, CLEAN = 0, 1, 2
SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "files": "doc_id bigint, repo string, path string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `data_dir`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared or inherited license of each source file in the `files` table."""
    return scan_licenses(read_table(spark, data_dir, "files"))


def _with_checksums(documents: pa.RecordBatch) -> pa.RecordBatch:
    checksums = [
        zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in documents["ids"]
    ]
    with_counts = documents.append_column(
        "n_tokens", pc.list_value_length(documents["ids"]).cast(pa.int64())
    )
    return with_counts.append_column(
        "ids_crc32", pa.array(checksums, pa.int64())
    ).drop_columns("ids")


def write_and_audit_tokens(
    documents: DataFrame, output: str | None = None, shard: Column | None = None
) -> DataFrame:
    """Write token files, overwriting any previous run, and read back doc_id, start, n_tokens and ids_crc32.

    Documents are sorted by id unless `shard` is given.
    """
    spark = documents.sparkSession
    with published(
        spark, output_dir := output or new_work_folder(spark, "tokens")
    ) as staging_dir:
        write_tokens(
            documents,
            staging_dir,
            get_tokenizer_path(VOCABULARY),
            end_id=0,
            sort_by_id=shard is None,
            shard=shard,
        )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return read_tokens(
        read_index(spark, output_dir), output_dir, _with_checksums, schema
    )


def packed_token_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token ids in doc_id order, and return each one's offset and checksum."""
    return write_and_audit_tokens(read_table(spark, data_dir, "documents"), output)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.8 on 5-word shingles."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "component_size")


def deduplicated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once, and return per-document counts and a checksum."""
    return remove_repeated_strings(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, with the supporting evidence."""
    documents = read_table(spark, data_dir, "documents")
    return contamination_report(
        documents, find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    )


def graded_labels(labels: DataFrame) -> DataFrame:
    """Combine the two labels into an ordinal grade: junk < well-written but abusive < clean, or null if unknown."""
    toxicity_grade = F.when(F.col("toxic") == 1, ABUSIVE).when(
        F.col("toxic") == 0, CLEAN
    )
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, toxicity_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, its probability of being clean, and whether it passes the filter."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        documents, graded_labels(read_table(spark, data_dir, "labels"))
    )
    return model.score(documents, min_grade=CLEAN)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds and all rows with a null id are held out from training."""
    documents = read_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    predictions = train_language_identifier(documents.filter(fold != 0)).identify(
        documents
    )
    held_out = F.coalesce(fold == 0, F.lit(True)).alias("held_out")
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "cross_entropy", "rejected"
    )


def cyclic_weights() -> Column:
    """Return source weights that cycle through 1, 2, 3 in source name order."""
    return F.col("source_rank") % 3 + 1


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words used from each document in a corpus-sized mix with at most three repeats."""
    return mix_sources(
        read_table(spark, data_dir, "documents"), cyclic_weights()
    ).usage()


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate three-line windows across the corpus, keeping the first occurrence."""
    cleaned = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        "text",
    )


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), filled AS (
    SELECT doc_id, number, regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g') AS content
    FROM lines WHERE content <> ''
), windows AS (
    SELECT doc_id, number, lead(number, 2) OVER document AS last_number,
           [content, lead(content) OVER document, lead(content, 2) OVER document] AS contents
    FROM filled WINDOW document AS (PARTITION BY doc_id ORDER BY number)
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(number, last_number + 1)) AS number
    FROM (
        SELECT * FROM windows WHERE last_number IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, number) > 1
    )
), marked AS (
    SELECT lines.*, covered.number IS NOT NULL AS removed,
           lag(covered.number) OVER (PARTITION BY lines.doc_id ORDER BY lines.number) IS NULL AS follows_kept
    FROM lines LEFT JOIN covered ON lines.doc_id = covered.doc_id AND lines.number = covered.number
)
SELECT doc_id, count(line) AS n_lines, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND follows_kept) AS n_spans,
       coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') AS text
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""


def exact_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run streaming exact deduplication and map each document to the one retained from its duplicate group."""
    job = ExactDeduplicator(
        spark,
        f"{data_dir}/documents.parquet",
        output or new_work_folder(spark, "exact-dedup"),
    )
    job.catch_up()
    return job.decisions().withColumnRenamed("digest", "text_sha256")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = max(doc_id) OVER equal AS kept, sha256(normalised) AS text_sha256
FROM (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS normalised
    FROM documents
) WINDOW equal AS (PARTITION BY normalised)
"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences, and return the position and checksum of each document piece."""
    packing = pack_documents(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(WORD_VOCABULARY),
        4096,
        end_id=1,
    )
    return packing.placed(
        packing.pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    ).drop("piece_id")


def alignment_report(alignment: Alignment) -> DataFrame:
    """Return each document's doc_id, alignment `statistics`, and the checksum of its alignment groups.

    The report is materialised because a lazy one would read the streams at the session's batch size, however large.
    """
    report = alignment.streams.select(
        "doc_id", alignment.statistics().alias("found"), stream_digest().alias("sum")
    )
    with session_settings(report.sparkSession, SMALL_BATCH_SETTINGS):
        return stage(
            report.select("doc_id", "found.*", F.col("sum").alias("groups_sha256")),
            "alignment-report",
        )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each document's byte-level and SentencePiece tokens align, and how typical its links are."""
    paths = get_tokenizer_path(VOCABULARY), get_tokenizer_path(PIECE_MODEL)
    return alignment_report(
        align_tokenizers(read_table(spark, data_dir, "documents"), *paths)
    )


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return each node's totals and a checksum of the ids ending there, keyed by minimum conv_id and depth."""
    digests = id_list_digests(trie.endings, "node_id", "conv_id")
    return trie.nodes.join(digests.hint("shuffle_hash"), "node_id", "left").selectExpr(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_size AS saved_tokens",
        "coalesce(digest, sha2('', 256)) AS ends_sha256",
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix and the characters saved in its subtree by storing shared turns once."""
    return trie_report(build_prefix_trie(read_table(spark, data_dir, "conversations")))
