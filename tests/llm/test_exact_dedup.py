"""Tests for streaming deduplication across batches, restarts, replays and hash collisions."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tartan.llm import exact_dedup, queries
from tartan.llm.bloom import BloomFilter
from tartan.llm.exact_dedup import ExactDeduplicator, sha256
from tests.comparison import assert_rows_equal
from tests.llm.brute_force import ASCII_LOWER
from tests.llm.samples import (
    assert_matches_sql,
    documents,
    make_edge_case_rows,
    read_table_rows,
)
from tests.small import get_shuffled_columns


def expected_decisions(rows) -> list[tuple]:
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(ASCII_LOWER), []).append(doc_id)
    sorted_groups = [
        sorted(ids, key=lambda key: (key is not None, key), reverse=True)
        for ids in groups.values()
    ]
    return [
        (doc_id, ids[0], len(ids), rank == 0)
        for ids in sorted_groups
        for rank, doc_id in enumerate(ids)
    ]


def parity_of_length(text):
    return (F.length(text) % 2).cast("string")


@pytest.mark.parametrize("digest", [sha256, parity_of_length])
def test_decisions_are_correct_across_restarts_replays_and_hash_collisions(
    spark, tmp_path, digest
):
    source_dir = tmp_path / "in coming"
    state_dir = tmp_path / "state"
    source_dir.mkdir()

    def ingest_file(name: str, rows) -> ExactDeduplicator:
        pq.write_table(documents(spark, rows).toArrow(), source_dir / name)
        job = ExactDeduplicator(spark, str(source_dir), str(state_dir), digest)
        job.catch_up()
        return job

    first_batch = [
        *make_edge_case_rows(),
        (20, "Straße É"),
        (21, "STRAßE É"),
        (22, "straße é"),
        (50, "Same"),
    ]
    second_batch = [
        (10, "same"),
        (23, "sTRAßE É"),
        (24, "same "),
        *((doc_id, "HOT") for doc_id in range(100, 400)),
    ]
    ingest_file("z.parquet", first_batch)
    assert list(Path(state_dir, "checkpoints", "groups", "state").rglob("*.changelog"))
    for commit in ("0", ".0.crc"):
        Path(state_dir, "checkpoints", "groups", "commits", commit).unlink()
    assert_rows_equal(
        ingest_file("a.parquet", second_batch).decisions().drop("digest"),
        expected_decisions(first_batch + second_batch),
    )


def test_empty_source_directory_has_no_decisions(spark, tmp_path):
    (tmp_path / "in").mkdir()
    job = ExactDeduplicator(spark, f"{tmp_path}/in", f"{tmp_path}/state")
    job.catch_up()
    assert job.decisions().collect() == []


def test_empty_table_has_no_decisions(spark, tmp_path):
    pq.write_table(documents(spark, []).toArrow(), tmp_path / "documents.parquet")
    assert queries.exact_duplicates(spark, str(tmp_path)).collect() == []


def test_batch_skips_earlier_logs_and_files_without_digest_matches(spark, tmp_path):
    (source_dir := tmp_path / "in").mkdir()
    files = {
        "hit": [(1, "one"), (2, "two")],
        "quiet": [(3, "three"), (4, "THREE")],
        "late": [(5, "One"), (6, "six")],
    }
    job = ExactDeduplicator(spark, str(source_dir), f"{tmp_path}/state")
    for name in ("hit", "quiet"):
        pq.write_table(documents(spark, files[name]).toArrow(), source_dir / name)
    job.catch_up()

    backups = {
        path: path.read_bytes()
        for path in [source_dir / "quiet", *tmp_path.glob("state/*/0/*.parquet")]
    }
    for path, content in backups.items():
        # Deliberately corrupt these files so that any attempt to read them fails.
        path.write_bytes(bytes(len(content)))
    pq.write_table(documents(spark, files["late"]).toArrow(), source_dir / "late")
    job.catch_up()
    for path, content in backups.items():
        path.write_bytes(content)
    assert len(backups) > 3
    assert_rows_equal(
        job.decisions().drop("digest"), expected_decisions(sum(files.values(), []))
    )


def test_failed_batch_is_not_visible_until_streaming_query_completes_it(
    spark, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("a failure that is made up for the test")

    (source_dir := tmp_path / "in").mkdir()
    rows = [(1, "ab"), (2, "AB"), (3, "cd")]
    pq.write_table(documents(spark, rows).toArrow(), source_dir / "first")
    job = ExactDeduplicator(
        spark, str(source_dir), f"{tmp_path}/state", parity_of_length
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "_check_hits", fail)
        job.catch_up()
    assert job.decisions().collect() == []

    streaming_query = job.follow("1 second")
    try:
        streaming_query.processAllAvailable()
        assert_rows_equal(job.decisions().drop("digest"), expected_decisions(rows))
    finally:
        streaming_query.stop()


def test_only_one_plan_shuffles_text_when_digests_do_not_collide(
    spark, tmp_path, monkeypatch
):
    def spy_parquet(writer, *args, original=DataFrameWriter.parquet, **options):
        shuffled_columns.append(get_shuffled_columns(writer._df))
        original(writer, *args, **options)

    shuffled_columns = []
    rows = [
        *make_edge_case_rows(),
        *((doc_id, f"Copy {doc_id % 7}") for doc_id in range(100, 400)),
    ]
    pq.write_table(documents(spark, rows).toArrow(), tmp_path / "documents.parquet")
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    assert_rows_equal(
        queries.exact_duplicates(spark, str(tmp_path)).drop("text_sha256"),
        expected_decisions(rows),
    )
    [text_shuffle_columns] = [
        columns for columns in shuffled_columns if "text" in columns
    ]
    assert "locator" not in text_shuffle_columns


def test_unique_rows_are_excluded_from_joins(spark, tmp_path, monkeypatch):
    def spy_spread_join(
        facts, table, *args, original=exact_dedup.spread_join, **options
    ):
        join_input_counts.extend([facts.count(), table.count()])
        return original(facts, table, *args, **options)

    join_input_counts = []
    rows = [(doc_id, f"text {doc_id % 980}") for doc_id in range(1000)]
    rows += [
        (None, "alone without an id"),
        (7, "alone with a used id"),
        (1000, None),
        (None, "both"),
        (None, "BOTH"),
    ]
    pq.write_table(documents(spark, rows).toArrow(), tmp_path / "documents.parquet")
    monkeypatch.setattr(exact_dedup, "spread_join", spy_spread_join)
    assert_rows_equal(
        queries.exact_duplicates(spark, str(tmp_path)).drop("text_sha256"),
        expected_decisions(rows),
    )
    assert 0 < max(join_input_counts) < 100


def test_row_with_null_digest_has_no_decision(spark, tmp_path):
    (source_dir := tmp_path / "in").mkdir()
    rows = [(1, "a"), (2, "A"), (3, "b")]
    pq.write_table(
        documents(spark, [*rows, (4, ""), (5, None)]).toArrow(), source_dir / "first"
    )
    job = ExactDeduplicator(
        spark,
        str(source_dir),
        f"{tmp_path}/state",
        lambda text: F.when(text != "", sha256(text)),
    )
    job.catch_up()
    assert_rows_equal(job.decisions().drop("digest"), expected_decisions(rows))


@pytest.mark.parametrize("max_locators", [0, 1000])
def test_bloom_filter_false_positives_do_not_affect_decisions(
    spark, tmp_path, monkeypatch, max_locators
):
    monkeypatch.setattr(exact_dedup, "MAX_BLOOM_LOCATORS", max_locators)
    monkeypatch.setattr(
        BloomFilter,
        "_place",
        lambda _: (F.lit(0).cast("long").alias("word"), F.lit(1).cast("long")),
    )
    (source_dir := tmp_path / "in").mkdir()
    first_batch = [
        (1, "ab"),
        (2, "ac"),
        (3, "Same"),
        (4, "alone"),
        (None, "nameless"),
        (5, None),
    ]
    second_batch = [
        (6, "AB"),
        (7, "AC"),
        (7, "AC"),
        (3, "same"),
        (None, ""),
        (8, "other"),
    ]
    job = ExactDeduplicator(
        spark,
        str(source_dir),
        f"{tmp_path}/state",
        lambda text: F.length(text).cast("string"),
    )
    for name, rows in (("early", first_batch), ("late", second_batch)):
        pq.write_table(documents(spark, rows).toArrow(), source_dir / name)
        job.catch_up()
    assert_rows_equal(
        job.decisions().drop("digest"), expected_decisions(first_batch + second_batch)
    )


def test_query_matches_sql_and_brute_force(spark, larger_dir):
    result_df = queries.exact_duplicates(spark, larger_dir)
    assert_matches_sql(result_df, queries.EXACT_DUPLICATES_SQL, larger_dir)
    assert_rows_equal(
        result_df.drop("text_sha256"), expected_decisions(read_table_rows(larger_dir))
    )
