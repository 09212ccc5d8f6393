"""Data skew tests: a third of the rows are identical and share a row key, but must not all land in one partition."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tartan.llm import queries
from tartan.llm.corpus import spread_join, select_keyed_texts, with_spans
from tartan.llm.decontamination import contamination_report
from tartan.llm.jaccard_join import drop_near_duplicates
from tartan.llm.mixing import mix_sources
from tartan.llm.substring_dedup import remove_repeated_strings
from tartan.llm.token_files import get_tokenizer_path, write_tokens
from tartan.session import session_settings

N_ROWS = 3000
N_REPEATS = N_ROWS // 3


@pytest.fixture
def table(spark) -> DataFrame:
    return spark.range(0, N_ROWS, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id",
        "IF(id % 3 = 0, 'not found', 'page ' || id) AS text",
        "'web' AS source",
        "map('extra', 1) AS _salt",
    )


@pytest.fixture
def wide_shuffles(spark):
    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        },
    ):
        yield


def assert_no_partition_skew(df: DataFrame) -> None:
    partition_counts = Counter(
        partition_id for (partition_id,) in df.select(F.spark_partition_id()).collect()
    )
    assert (
        partition_counts.total() == N_ROWS
        and max(partition_counts.values()) < 0.8 * N_REPEATS
    )


def test_identical_fact_rows_get_different_salts(table, wide_shuffles):
    assert_no_partition_skew(
        spread_join(table.select("text"), table.groupBy("text").count(), ["text"])
    )


def test_span_join_distributes_duplicates_across_partitions(table, wide_shuffles):
    texts_df = select_keyed_texts(table)
    spans_df = texts_df.filter("doc_id IS NULL").selectExpr(
        "row_key", "array(named_struct('start', 0, 'end', 3)) AS spans"
    )
    joined_df = with_spans(texts_df, spans_df.distinct())
    assert_no_partition_skew(joined_df)
    assert joined_df.filter(F.size("spans") == 1).count() == N_REPEATS


def test_contamination_report_distributes_duplicates_across_partitions(
    table, wide_shuffles
):
    leak_exprs = (
        "1L AS item_id",
        "1D AS cosine",
        "1D AS lcs_share",
        "2L AS longest_run",
        "true AS answer_found",
    )
    leak_exprs += ("1D AS phrase_share",)
    report_df = contamination_report(
        table,
        select_keyed_texts(table)
        .filter("doc_id IS NULL")
        .selectExpr("row_key", *leak_exprs),
    )
    partition_counts = Counter(
        partition_id
        for partition_id, contaminated in report_df.select(
            F.spark_partition_id(), "contaminated"
        ).collect()
        if contaminated
    )
    assert (
        partition_counts.total() == N_REPEATS
        and max(partition_counts.values()) < 0.8 * N_REPEATS
    )


def test_duplicates_are_written_to_multiple_token_files_in_id_order(
    table, wide_shuffles, tmp_path
):
    index_rows = (
        write_tokens(table, str(tmp_path), get_tokenizer_path(queries.VOCABULARY))
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in index_rows] == [None] * N_REPEATS + [
        doc_id for doc_id in range(N_ROWS) if doc_id % 3
    ]
    assert max(Counter(row.shard for row in index_rows).values()) < 0.8 * N_REPEATS


def test_substring_dedup_counts_duplicate_rows_as_separate_occurrences(table):
    cleaned_df = remove_repeated_strings(table, min_bytes=len("not found"))
    removal_counts = Counter(
        (row.doc_id is None, row.n_removed) for row in cleaned_df.collect()
    )
    assert removal_counts == {
        (True, len("not found")): N_REPEATS,
        (False, 0): N_ROWS - N_REPEATS,
    }


def test_single_source_mix_preserves_duplicates(table):
    mixed_df = mix_sources(table, F.lit(1)).mixed_documents()
    assert mixed_df.dtypes == table.dtypes
    assert Counter(mixed_df.select("doc_id", "text").collect()) == Counter(
        table.select("doc_id", "text").collect()
    )


def test_drop_near_duplicates_keeps_one_copy_of_identical_rows(table):
    deduplicated_df = drop_near_duplicates(table)
    assert deduplicated_df.dtypes == table.dtypes
    assert Counter(deduplicated_df.select("doc_id", "text").collect()) == Counter(
        set(table.select("doc_id", "text").collect())
    )
