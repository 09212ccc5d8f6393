"""Test that the Bloom filter splits rows into two disjoint sets with no false negatives, even when saturated."""

import pytest

from tartan.llm import bloom
from tartan.llm.bloom import BloomFilter


@pytest.mark.parametrize(
    ("max_words", "most_passing"), [(bloom.MAX_WORDS, 2_500), (1, 20_000)]
)
def test_splits_all_rows_without_false_negatives(
    spark, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr(bloom, "MAX_WORDS", max_words)
    df = spark.range(20_000).selectExpr("nullif(id, 0) AS key", "id AS _word_0")
    bloom_filter = BloomFilter(df.filter("_word_0 % 10 = 0"), "key")
    possible, absent = (
        [row[1] for row in filter_fn(df).collect()]
        for filter_fn in (bloom_filter.possible, bloom_filter.absent)
    )
    assert set(range(0, 20_000, 10)) <= set(possible) and len(possible) <= most_passing
    assert sorted(possible + absent) == list(range(20_000))


def test_empty_filter_reports_all_rows_absent(spark):
    bloom_filter = BloomFilter(spark.range(0), "id")
    assert (
        bloom_filter.possible(spark.range(9)).count(),
        bloom_filter.absent(spark.range(9)).count(),
    ) == (0, 9)
