"""Tests that line deduplication keeps the first occurrence of each line window and removes later ones."""

import random

from tartan.llm import queries
from tartan.llm.line_dedup import remove_repeated_lines
from tests.comparison import assert_rows_equal
from tests.llm import brute_force as brute
from tests.llm.samples import assert_matches_sql, documents, make_edge_case_rows


def test_merges_overlapping_windows_and_ignores_blank_lines(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\na\nb\nc\nd\ny\n a \n\nb\r\nc\n"),
        (3, "a\nb\nz\nab\nc\nd"),
        (4, "r\nr\nr\nr\nr"),
        (5, "k\nl\nm"),
        (None, "k\nl\nm"),
    ]
    expected = [
        (1, "a\nb\nc\nd", 4, 0, []),
        (2, "x\ny\n", 11, 8, [(1, 5), (6, 10)]),
        (3, "a\nb\nz\nab\nc\nd", 6, 0, []),
        (4, "r", 5, 4, [(1, 5)]),
        (5, "", 3, 3, [(0, 3)]),
        (None, "k\nl\nm", 3, 0, []),
    ]
    assert_rows_equal(remove_repeated_lines(documents(spark, rows)), expected)


def test_preserves_edge_case_rows_and_deduplicates_shared_footer(spark):
    unchanged_rows = [
        *make_edge_case_rows(),
        *[(9, "p\nq\ns")] * 2,
        (100, "100\nf\ng\nh"),
    ]
    rows_with_footer = [(doc_id, f"{doc_id}\nf\ng\nh") for doc_id in range(101, 700)]
    expected = [
        (doc_id, text or "", len(text.split("\n")) if text else 0, 0, [])
        for doc_id, text in unchanged_rows
    ]
    expected += [
        (doc_id, str(doc_id), 4, 3, [(1, 4)]) for doc_id, _ in rows_with_footer
    ]
    assert_rows_equal(
        remove_repeated_lines(documents(spark, unchanged_rows + rows_with_footer)),
        expected,
    )


def test_random_documents_with_few_distinct_lines_match_brute_force(spark):
    rng = random.Random(0)
    lines = ["a", " a", "", "\t", *"bcdefghi"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(15))))
        for doc_id in range(200)
    ]
    result_df = remove_repeated_lines(documents(spark, rows)).select("doc_id", "text")
    assert_rows_equal(result_df, brute.remove_duplicate_lines(rows))


def test_empty_table_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []


def test_query_matches_sql(spark, larger_dir):
    assert_matches_sql(
        queries.deduplicated_lines(spark, larger_dir),
        queries.DEDUPLICATED_LINES_SQL,
        larger_dir,
    )
