"""Pipeline that turns raw documents into token files for training. This module belongs to `tartan.llm`.

Every stage takes (spark, docs, sf_dir). Its output is written to Parquet and read back as the next stage's `docs`.
In every stage, empty input gives empty output, and very long texts are processed without truncation, using memory
proportional to their length. All stages except the last preserve every column, whatever its name. Stages that run
Python code cap the session's Arrow batch size at a few megabytes, unless a limit is already configured.
"""

import hashlib
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tartan.llm.decontamination import drop_contaminated, find_leaks
from tartan.llm.jaccard_join import drop_near_duplicates
from tartan.llm.language_id import LanguageIdentifier, train_language_identifier
from tartan.llm.mixing import mix_sources
from tartan.llm.queries import cyclic_weights, read_table, write_and_audit_tokens
from tartan.storage import (
    OwnedFiles,
    exists,
    require_replaceable,
    get_shared_folder,
    new_work_folder,
    write_table,
)

PART_FILE_PATTERN = r"/part-(\d+)[^/]*$"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since a task holds several off-heap copies of a batch.

    The setting is not restored afterwards because stage results are evaluated lazily.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    identifier: str | None = None,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Drop documents that the language identifier rejects or whose language is not in `languages`, if given.

    The models are loaded from the `identifier` path, or else trained on the rows that have a `lang`. If neither is
    available, only texts without letters are dropped. Null and empty texts are always dropped. Duplicate rows are
    classified independently, and ties resolve to the first language.
    """
    _limit_batch_size(spark)
    models = (
        LanguageIdentifier.load(spark, identifier)
        if identifier
        else train_language_identifier(docs)
    )
    return models.accepted(docs, languages)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group (nulls last).

    Identical rows are reduced to one. Null and empty texts are never grouped and are always kept.
    """
    _limit_batch_size(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`.

    The search is fitted on all documents. Null and empty texts are kept. Ids are not used, so duplicate rows are kept
    or dropped together and no tie-breaking is needed.
    """
    _limit_batch_size(spark)
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times according to the source mix, with one shuffled shard per partition.

    A null source is treated as a separate source, and null and empty texts are never sampled. Duplicate rows count
    separately, and all ordering is determined by a seeded hash.
    """
    return mix_sources(docs, cyclic_weights()).mixed_documents()


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write each stored shard of the mix to a token file in row order, and return every row's position and checksum.

    A null or empty text is encoded as just the end token id. Duplicate rows are all written, and unrelated columns are
    not read.
    """
    _limit_batch_size(spark)
    part_number = F.regexp_extract(F.input_file_name(), PART_FILE_PATTERN, 1).try_cast(
        "int"
    )
    return write_and_audit_tokens(
        docs, output, F.coalesce(part_number, F.spark_partition_id())
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_by_source),
    ("token_files", write_token_files),
]


def _fingerprint(spark: SparkSession, inputs: list[str], settings: tuple) -> str:
    """Hash the settings and each input file's path, size and modification time, without reading file contents."""
    files_df = spark.read.load(inputs, "binaryFile", recursiveFileLookup=True)
    metadata_hash = files_df.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
    return hashlib.sha256(repr((metadata_hash, settings)).encode()).hexdigest()[:32]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    identifier: str | None = None,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, writing token files to `output` (by default, in the shared folder).

    Existing token files are replaced only once the new ones are complete. A failed run leaves its last completed
    stage's output in the shared folder as a checkpoint, and the same call on unchanged input resumes from it.
    """
    require_replaceable(spark, output := output or new_work_folder(spark, "tokens"))
    inputs = [
        f"{sf_dir}/documents.parquet",
        f"{sf_dir}/benchmark.parquet",
        *filter(None, [identifier]),
    ]
    prefix = f"{get_shared_folder(spark)}/corpus-{_fingerprint(spark, inputs, (output, sorted(languages or ())))}"
    options = {keep_known_languages: {"identifier": identifier, "languages": languages}}
    *transform_stages, (_, write_stage) = STAGES
    paths = [f"{prefix}-{name}" for name, _ in transform_stages]
    n_completed = max(
        (index for index, path in enumerate(paths, 1) if exists(spark, path)), default=0
    )
    docs = read_table(spark, sf_dir, "documents")
    owned_files = OwnedFiles(spark)
    if n_completed:
        docs = spark.read.schema(docs.schema).parquet(paths[n_completed - 1])
    for index, (_, transform) in enumerate(transform_stages[n_completed:], n_completed):
        docs = write_table(
            transform(spark, docs, sf_dir, **options.get(transform, {})), paths[index]
        )
        # Delete the previous checkpoint as soon as this stage's output is written.
        owned_files.add([paths[index]])
        owned_files.remove(paths[:index])
    audit_df = write_stage(spark, docs, sf_dir, output)
    owned_files.remove(paths)
    return audit_df
