"""Tests for source mixing: targets, exact quotas, the sampling distribution and the mixed documents."""

from collections import Counter
from math import comb

import pytest
from pyspark.sql import functions as F

from tartan.frames import dataframe_from_rows
from tartan.llm import queries
from tartan.llm.mixing import MAX_SOURCES, MixSettings, fixed_weights, mix_sources
from tartan.llm.splitting_tree import sample_hypergeometric, split_quotas
from tests.llm import brute_force as brute
from tests.llm.samples import documents, make_edge_case_rows, read_table_rows
from tests.small import get_physical_plan

SCHEMA = "doc_id bigint, text string, source string"


def assert_follows_cycling_weights(usage, rows) -> None:
    source_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(brute.WORD_PATTERN.findall(text or ""))
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = brute.compute_mix_targets(
        source_sizes,
        {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)},
    )
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (doc_id, len(brute.WORD_PATTERN.findall(text or "")))
        for doc_id, text, _ in rows
    )
    for source, target in targets.items():
        source_usage = [row for row in usage if row.source == source]
        assert all(
            row.source_size == source_sizes[source]
            and row.target == pytest.approx(target)
            for row in source_usage
        )
        assert (
            abs(sum(row.taken for row in source_usage) - target)
            <= max(row.size for row in source_usage) / 2
        )
        repeats = [row.taken / row.size for row in source_usage if row.size] or [0]
        assert max(repeats) <= min(3, min(repeats) + 1)


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(*params: int, n_draws: int) -> list[int]:
        sample_col = sample_hypergeometric(
            *(F.lit(param).cast("long") for param in params), F.col("id")
        )
        return [row[0] for row in spark.range(n_draws).select(sample_col).collect()]

    counts = Counter(draw_samples(12, 7, 8, n_draws=20_000))
    assert set(counts) == {3, 4, 5, 6, 7}
    for outcome, count in counts.items():
        assert count / 20_000 == pytest.approx(
            comb(7, outcome) * comb(5, 8 - outcome) / comb(12, 8), abs=0.012
        )
    squared_deviations = [
        (outcome - 150_000) ** 2
        for outcome in draw_samples(1_000_000, 300_000, 500_000, n_draws=200)
    ]
    assert sum(squared_deviations) / 200 == pytest.approx(
        500_000 * 0.3 * 0.7 * 0.5, rel=0.3
    )


def test_split_quotas_assigns_each_slot_once_and_balances_shards(spark):
    quotas = {0: 1000, 1: 0, 2: 1, 3: 333}
    allocations = split_quotas(
        dataframe_from_rows(spark, "source_rank int, n_blocks bigint", quotas.items()),
        70,
        seed=1,
    ).collect()
    slots = sorted(
        (row.source_rank, row.first_slot + offset)
        for row in allocations
        for offset in range(row.n_blocks)
    )
    assert slots == [
        (source, slot) for source, quota in quotas.items() for slot in range(quota)
    ]
    assert {
        sum(row.n_blocks for row in allocations if row.shard == shard)
        for shard in range(70)
    } == {19, 20}


def test_max_sources_are_split_exactly_across_multiple_tasks(spark):
    quotas_df = spark.range(MAX_SOURCES).selectExpr(
        "int(id) AS source_rank", "id % 5 AS n_blocks"
    )
    allocations = (
        split_quotas(quotas_df, 8, seed=1)
        .withColumn("task", F.spark_partition_id())
        .toArrow()
        .to_pandas()
    )
    assert (
        allocations.groupby("shard").n_blocks.sum().tolist() == [MAX_SOURCES // 4] * 8
        and allocations.task.nunique() > 1
    )
    totals = allocations.groupby("source_rank").n_blocks.sum()
    assert len(totals) == 0.8 * MAX_SOURCES and (totals == totals.index % 5).all()


def test_query_approximates_targets_using_only_built_in_functions(spark, larger_dir):
    usage_df = queries.source_mix(spark, larger_dir)
    assert_follows_cycling_weights(
        usage_df.collect(),
        read_table_rows(larger_dir, columns=("doc_id", "text", "source")),
    )
    assert not any(
        keyword in get_physical_plan(usage_df)
        for keyword in ("Python", "Arrow", "Pandas", "NestedLoop")
    )


def test_mixed_documents_match_capped_usage_on_edge_cases_regardless_of_partitioning(
    spark,
):
    sources = ["Z", None, "a", "\N{GRINNING FACE}", "\N{REPLACEMENT CHARACTER}", ""]
    rows = [(*row, "big") for row in make_edge_case_rows()] + [(50, None, "wordless")]
    rows += [
        (doc_id, "word " * (doc_id % 40), sources[doc_id % 6])
        for doc_id in range(100, 400)
    ]
    settings = MixSettings(block_words=64, shard_words=3000)
    documents_df = documents(spark, rows, SCHEMA)
    usage = (
        mix_sources(documents_df, queries.cyclic_weights(), settings).usage().collect()
    )
    assert_follows_cycling_weights(usage, rows)
    assert any(row.taken == 3 * row.size > 0 for row in usage)

    reordered_df = documents(spark, rows[::-1], SCHEMA).repartition(5)
    mixed_df = mix_sources(
        reordered_df, queries.cyclic_weights(), settings
    ).mixed_documents()
    ids = [row.doc_id for row in mixed_df.collect()]
    assert mixed_df.columns == documents_df.columns and Counter(ids) == Counter(
        row.doc_id for row in usage for _ in row.shards
    )
    assert (
        sum(current_id == next_id for current_id, next_id in zip(ids, ids[1:]))
        < len(ids) / 20
    )


def test_fixed_weights_exclude_unlisted_sources(spark):
    rows = [(doc_id, "two words", [None, "a", "b"][doc_id % 3]) for doc_id in range(60)]
    mix = mix_sources(
        documents(spark, rows, SCHEMA),
        fixed_weights({"a": 2, None: 1}),
        MixSettings(volume=0.5),
    )
    assert dict(mix.usage().groupBy("source").sum("taken").collect()) == {
        "a": 40,
        None: 20,
        "b": 0,
    }


def test_empty_table_returns_empty_mix(spark):
    assert (
        mix_sources(documents(spark, [], SCHEMA), queries.cyclic_weights())
        .usage()
        .collect()
        == []
    )
