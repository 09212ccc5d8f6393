"""Tests that the sharded prefix trie matches an unsharded reference. All conversations are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tartan.frames import dataframe_from_rows
from tartan.llm import digests, prefix_trie, queries
from tartan.llm.double_array import FREE_SLOT, DoubleArrayTrie
from tartan.llm.prefix_trie import build_prefix_trie
from tartan.llm.text import lengths_to_offsets
from tests.comparison import assert_rows_equal
from tests.llm import brute_force as brute
from tests.llm.samples import documents, generate_text, read_table_rows

TURNS_SCHEMA = queries.SCHEMAS["conversations"]
SEQUENCES_STRATEGY = st.lists(
    st.lists(st.integers(0, 5) | st.integers(0, 200), max_size=6),
    min_size=1,
    max_size=60,
)


def flatten_sequences(sequences) -> tuple[np.ndarray, np.ndarray]:
    return np.array(sum(sequences, []), dtype=np.int64), lengths_to_offsets(
        list(map(len, sequences))
    )


def make_turn_rows(conversations: dict) -> list[tuple]:
    return [
        (conv_id, turn_index, *turn)
        for conv_id, turns in conversations.items()
        for turn_index, turn in enumerate(turns)
    ]


@settings(deadline=None)
@given(SEQUENCES_STRATEGY, SEQUENCES_STRATEGY)
def test_double_array_has_exactly_one_node_per_prefix(sequences, probes):
    def list_prefixes(seqs) -> list[tuple]:
        return [
            tuple(sequence[: depth + 1])
            for sequence in seqs
            for depth in range(len(sequence))
        ]

    trie = DoubleArrayTrie(*flatten_sequences(sequences))
    node_by_prefix = dict(
        zip(list_prefixes(sequences), trie.walk(*flatten_sequences(sequences)).tolist())
    )
    assert (
        sorted(node_by_prefix.values())
        == np.flatnonzero(trie.check != FREE_SLOT).tolist()
    )
    assert trie.walk(*flatten_sequences(probes)).tolist() == [
        node_by_prefix.get(prefix, FREE_SLOT) for prefix in list_prefixes(probes)
    ]


def test_large_double_array_has_few_free_slots():
    codes = np.random.default_rng(0).zipf(1.3, 100_000) % 5000
    assert (
        DoubleArrayTrie(codes, np.arange(0, 100_001, 5)).check == FREE_SLOT
    ).mean() < 0.1


@pytest.mark.parametrize("shard_turns", [1, 30, 10_000])
def test_nodes_are_independent_of_shard_boundaries(spark, shard_turns, monkeypatch):
    monkeypatch.setattr(digests, "BLOCK_IDS", 16)
    rng = random.Random(shard_turns)
    choices = [("user", "hi"), ("user", "né \N{GRINNING FACE}"), ("bot", "hi")]
    conversations = {
        conv_id: rng.choices(choices, [5, 1, 1], k=rng.randrange(8))
        for conv_id in range(-50, 250)
    }
    conversations |= {conv_id: choices for conv_id in range(1000, 1150)}
    conv_ids_df = dataframe_from_rows(
        spark, "conv_id bigint", [(conv_id,) for conv_id in [*conversations, 7, None]]
    )
    trie = build_prefix_trie(
        dataframe_from_rows(spark, TURNS_SCHEMA, make_turn_rows(conversations)),
        conv_ids_df,
        shard_turns=shard_turns,
    )
    assert_rows_equal(queries.trie_report(trie), brute.build_trie_report(conversations))


@pytest.mark.parametrize(("leg_turns", "shard_turns"), [(1, 40), (3, 1), (4, 10_000)])
def test_nodes_are_independent_of_conversation_segment_boundaries(
    spark, leg_turns, shard_turns, monkeypatch
):
    monkeypatch.setattr(prefix_trie, "LEG_TURNS", leg_turns)
    rng = random.Random(leg_turns)
    choices = [("user", "hi"), ("bot", "hello")]
    conversations = {
        conv_id: rng.choices(choices, [8, 1], k=rng.randrange(14))
        for conv_id in range(-20, 100)
    }
    conv_ids_df = dataframe_from_rows(
        spark, "conv_id bigint", [(conv_id,) for conv_id in conversations]
    )
    trie = build_prefix_trie(
        dataframe_from_rows(spark, TURNS_SCHEMA, make_turn_rows(conversations)),
        conv_ids_df,
        shard_turns=shard_turns,
    )
    assert_rows_equal(queries.trie_report(trie), brute.build_trie_report(conversations))


def test_very_long_conversation_is_distributed_across_shards(spark):
    n_long = 30_000
    n_shared = 2 * prefix_trie.LEG_TURNS
    turns_df = spark.range(n_long + n_shared).selectExpr(
        f"id DIV {n_long} AS conv_id", f"id % {n_long} AS turn"
    )
    trie = build_prefix_trie(
        turns_df.selectExpr("*", "string(turn) AS role", "'abc' AS text"),
        shard_turns=1000,
    )
    shard_nodes_df = spark.read.parquet(*trie.nodes.inputFiles())
    assert (
        shard_nodes_df.groupBy("shard").count().agg(F.max("count")).first()[0]
        <= 1000 + prefix_trie.LEG_TURNS
    )
    expected = [
        (
            depth,
            1 + (depth <= n_shared),
            int(depth < n_long),
            1,
            3 * max(0, n_shared + 1 - max(depth, 1)),
        )
        for depth in range(n_long + 1)
    ]
    assert_rows_equal(
        trie.nodes.select("depth", "n_convs", "n_children", "n_leaves", "saved_size"),
        expected,
    )
    terminal_nodes_df = trie.endings.join(trie.nodes.drop("conv_id"), "node_id")
    assert_rows_equal(
        terminal_nodes_df.select("conv_id", "depth", "n_ends"),
        [(0, n_long, 1), (1, n_shared, 1)],
    )


def test_edge_case_rows_map_to_expected_nodes(spark):
    long_text = generate_text(0, 200_000)
    long_conversation = [("user", str(i % 3)) for i in range(1500)]
    rows = [
        (1, 5, None, None),
        (1, None, "a", "b"),
        (2, 0, "a", "b"),
        (2, 9, "", ""),
        (None, 0, "lost", "turn"),
    ]
    rows += [
        (3, 0, "ab", ""),
        (4, 0, "a", "b"),
        (4, 0, "a", "b"),
        (2**62, 0, "a", long_text),
        (-1, 3, "a", long_text),
    ]
    conversations = {
        1: [("a", "b"), ("", "")],
        2: [("a", "b"), ("", "")],
        3: [("ab", "")],
        4: [("a", "b")] * 2,
    }
    conversations |= {
        2**62: [("a", long_text)],
        -1: [("a", long_text)],
        5: long_conversation,
        6: long_conversation[:1000],
    }
    trie = build_prefix_trie(
        documents(
            spark,
            rows + make_turn_rows({5: long_conversation, 6: long_conversation[:1000]}),
            TURNS_SCHEMA,
        ),
        shard_turns=1,
    )
    assert_rows_equal(queries.trie_report(trie), brute.build_trie_report(conversations))

    node_by_id = {bytes(node.node_id): node for node in trie.node_turns().collect()}
    for conv_id, node_id in trie.endings.collect():
        turns = []
        while node := node_by_id.get(bytes(node_id)):
            turns.append((node.role, node.text))
            node_id = node.parent_id
        assert turns[::-1] == conversations[conv_id]


def test_tied_turns_sort_deterministically_and_size_is_configurable(spark):
    rows = [
        (1, 0, "user", "a b c"),
        (1, 0, "user", "d e"),
        (2, 4, "user", "d e"),
        (2, 4, "user", "a b c"),
    ]
    nodes_df = build_prefix_trie(
        dataframe_from_rows(spark, TURNS_SCHEMA, rows),
        size=F.size(F.split("text", " ")),
    ).nodes
    assert_rows_equal(
        nodes_df.select("depth", "n_convs", "n_ends"), [(0, 2, 0), (1, 2, 0), (2, 2, 2)]
    )
    assert nodes_df.filter("depth = 0").first().saved_size == 5


def test_conversations_with_common_prefix_are_distributed_across_shards(spark):
    turns_df = spark.range(12_000).selectExpr(
        "id DIV 4 AS conv_id", "id % 4 AS turn", "'user' AS role"
    )
    turns_df = turns_df.withColumn(
        "text", F.expr("IF(turn < 3, 'same', string(conv_id))")
    )
    trie = build_prefix_trie(turns_df, shard_turns=1000)
    shard_nodes_df = spark.read.parquet(*trie.nodes.inputFiles())
    assert (
        max(
            Counter(
                row.shard for row in shard_nodes_df.select("shard").collect()
            ).values()
        )
        <= 204
    )
    result_df = trie.nodes.filter("depth = 3").select(
        "conv_id", "n_convs", "n_children", "n_leaves", "saved_size"
    )
    assert_rows_equal(result_df, [(0, 3000, 3000, 3000, 2999 * len("same"))])


def test_query_matches_brute_force(spark, larger_dir):
    conversations = brute.group_turns_by_conversation(
        read_table_rows(
            larger_dir, "conversations", ("conv_id", "turn", "role", "text")
        )
    )
    assert_rows_equal(
        queries.conversation_prefixes(spark, larger_dir),
        brute.build_trie_report(conversations),
    )


def test_empty_table_produces_no_root_node(spark):
    assert (
        queries.trie_report(
            build_prefix_trie(dataframe_from_rows(spark, TURNS_SCHEMA, []))
        ).collect()
        == []
    )
