"""Tests that the parity-sketch join finds exactly the same similar pairs as an all-pairs comparison."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tartan.frames import dataframe_from_rows
from tartan.llm import jaccard_join, queries
from tartan.llm.components import connected_components
from tartan.llm.corpus import scratch_tables
from tartan.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from tartan.llm.parity_sketch import SimilaritySettings, bit_sketch, hamming_distances
from tests.comparison import assert_rows_equal
from tests.llm import brute_force as brute
from tests.llm.samples import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.small import get_physical_plan


def make_jaccard_edge_cases() -> list[tuple]:
    """Build pairs at and just below the threshold across size bands, a chain, a cluster, boilerplate and short texts."""
    words = generate_text(10, 400).split()
    base_text = generate_text(11, 120)
    boilerplate = generate_text(12, 80)
    texts = [
        " ".join(words[: n_shingles + 4])
        for n_shingles in (3, 4, 5, 28, 35, 44, 56, 70, 112, 140, 176)
    ]
    texts += [
        " ".join(generate_text(13, 300).split()[start : start + 100])
        for start in range(0, 200, 9)
    ]
    texts += [replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(60)]
    texts += [
        f"{boilerplate} {generate_text(seed, seed % 25)}" for seed in range(100, 130)
    ]
    texts += [
        "a b",
        "A\tB\n",
        "a b c",
        "b a",
        "É",
        "é",
        "a\N{NO-BREAK SPACE}b",
        "x " * 5,
        "x " * 50,
        "x " * 4,
    ]
    return list(enumerate(texts, 100))


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aA \n\x1cé", max_size=40), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_shingle_and_hash_set_sizes_match_brute_force(texts, n_words):
    similarity = SimilaritySettings(n_words)
    sizes = [len(brute.shingle_set(text, n_words)) for text in texts]
    assert [
        len(hashes) for hashes in similarity.hashed_sets(pa.array(texts, pa.string()))
    ] == sizes
    assert [len(similarity.shingles((text or "").encode())) for text in texts] == sizes


@settings(deadline=None)
@given(
    st.integers(1, 300), st.integers(0, 40), st.integers(0, 40), st.integers(30, 100)
)
def test_sketches_have_no_false_negatives(n_common, n_left, n_right, percent):
    elements = np.random.default_rng(n_common).integers(
        2**64, size=n_left + n_common + n_right, dtype=np.uint64
    )
    hash_sets = (elements[: n_left + n_common], elements[n_left:])
    similarity = SimilaritySettings(percent=percent)
    band = similarity.bands(max(map(len, hash_sets)))[0]
    left_sketch, right_sketch = (
        np.frombuffer(bit_sketch(hashes, band), np.uint64) for hashes in hash_sets
    )
    assert hamming_distances(left_sketch, right_sketch[None]) <= n_left + n_right
    if 100 * n_common >= percent * len(elements):
        leading_segments = [
            set(similarity.leading_segments(hashes, band)) for hashes in hash_sets
        ]
        for hashes, segments in zip(hash_sets, leading_segments):
            assert band in similarity.bands(len(hashes))
            assert len(
                segments - set.intersection(*leading_segments)
            ) <= similarity.most_differences(len(hashes))


def test_groups_match_brute_force_on_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 16)
    rows = make_jaccard_edge_cases() + make_edge_case_rows()
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert_rows_equal(
        groups_df.drop("is_first", "row_key"), brute.find_near_duplicates(rows)
    )
    representatives = groups_df.filter("is_first").collect()
    assert sum(row.component_size for row in representatives) == len(rows)
    assert all(row.doc_id == row.component_id for row in representatives)


def test_pairs_match_brute_force_at_custom_threshold(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 16)
    rows = list(enumerate(dict.fromkeys(text for _, text in make_jaccard_edge_cases())))
    rows_with_duplicate = [*rows, (len(rows), rows[5][1])]
    pairs_df, membership_df = find_similar_pairs(
        documents(spark, rows_with_duplicate), SimilaritySettings(3, 70)
    )
    assert_rows_equal(
        pairs_df,
        [
            (rows[i][0], rows[j][0], jaccard)
            for (i, j), jaccard in brute.links(rows, 3, 70).items()
        ],
    )
    degrees = Counter(
        doc_id for pair in brute.links(rows_with_duplicate, 3, 70) for doc_id in pair
    )
    assert_rows_equal(
        membership_df,
        [
            (doc_id, 5 if doc_id == len(rows) else doc_id, degrees[doc_id])
            for doc_id, _ in rows_with_duplicate
        ],
    )


def test_query_matches_brute_force(spark, sample_dir):
    assert_rows_equal(
        queries.near_duplicates(spark, sample_dir),
        brute.find_near_duplicates(read_table_rows(sample_dir)),
    )


@pytest.fixture
def verified(monkeypatch) -> list[int]:
    """Record how many candidate pairs each step submits for exact verification against their texts."""
    counts = []
    original = jaccard_join._Candidates.links_among

    def spy_links_among(candidates, pairs):
        counts.append(pairs.count())
        return original(candidates, pairs)

    monkeypatch.setattr(jaccard_join._Candidates, "links_among", spy_links_among)
    return counts


def test_large_group_is_deduplicated_without_all_pairs_comparison(spark, verified):
    base_text = generate_text(0, 200)
    rows = (
        [(1, base_text)] * 300
        + [(seed, replace_random_words(base_text, seed, 2)) for seed in range(2, 400)]
        + [(None, "alone")]
    )
    documents_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns and sum(verified) < 2 * 400
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), [(1, base_text), (None, "alone")]
    )


def test_large_groups_with_shared_boilerplate_need_few_comparisons_per_text(
    spark, verified
):
    base_texts = [
        f"{generate_text(0, 200)} {generate_text(seed, 30)}" for seed in (1, 2, 3)
    ]
    rows = [
        (doc_id, replace_random_words(base_texts[doc_id % 3], doc_id, 1))
        for doc_id in range(450)
    ]
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert_rows_equal(
        groups_df.drop("is_first", "row_key"), brute.find_near_duplicates(rows)
    )
    assert groups_df.filter("is_first").count() == 3 and sum(verified) < 3 * len(rows)


def test_later_passes_find_matches_ranked_below_sketch_false_positives(
    spark, monkeypatch, verified
):
    monkeypatch.setattr(jaccard_join, "bit_sketch", lambda hashes, band: bytes(8))
    monkeypatch.setattr(
        jaccard_join,
        "_stars",
        lambda candidates: candidates.classes.selectExpr("*", "node AS label"),
    )
    rows = [
        (
            doc_id,
            f"{generate_text(0, 200)} {generate_text(1 + doc_id % 20, 30)} end{doc_id}",
        )
        for doc_id in range(40)
    ]
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert_rows_equal(
        groups_df.drop("is_first", "row_key"), brute.find_near_duplicates(rows)
    )
    assert groups_df.filter("is_first").count() == 20 and len(verified) > 1
    assert verified[0] <= jaccard_join.MAX_PARTNERS * len(rows)


def test_dense_cell_members_are_joined_with_labels_once_per_pass(spark, monkeypatch):
    def spy_close_pairs(
        candidates, members, n_partners, original=jaccard_join._Candidates.close_pairs
    ):
        passes.append(
            (
                "Join" in get_physical_plan(members),
                members.count() - candidates.members.count(),
            )
        )
        return original(candidates, members, n_partners)

    passes = []
    rows = [
        (seed, replace_random_words(generate_text(0, 120), seed, 1 + seed % 4))
        for seed in range(60)
    ]
    monkeypatch.setattr(jaccard_join._Candidates, "close_pairs", spy_close_pairs)
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 16)
    groups_df = near_duplicate_groups(documents(spark, rows))
    assert_rows_equal(
        groups_df.drop("is_first", "row_key"), brute.find_near_duplicates(rows)
    )
    assert set(passes) == {(False, 0)}


def test_texts_without_near_duplicates_are_excluded_from_joins(spark, monkeypatch):
    def spy_one_row_per_key(df, *args, original=jaccard_join.one_row_per_key):
        join_input_counts.append(df.count())
        return original(df, *args)

    join_input_counts = []
    unique_rows = [(seed, generate_text(seed, 40)) for seed in range(100, 1100)]
    monkeypatch.setattr(jaccard_join, "one_row_per_key", spy_one_row_per_key)
    duplicate_rows = [
        (5000, unique_rows[0][1].upper().replace("SS", "ß").replace("É", "é")),
        (101, unique_rows[0][1] + " more"),
    ]
    expected = Counter(unique_rows + make_edge_case_rows()) - Counter(
        [(8, generate_text(2, 60)), (None, generate_text(1, 60))]
    )
    deduplicated_df = drop_near_duplicates(
        documents(spark, unique_rows + duplicate_rows + make_edge_case_rows())
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"), list(expected.elements())
    )
    assert len(join_input_counts) == 2 and sum(join_input_counts) < 100


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = [
        *((node, node + 1) for node in range(40)),
        *((100, leaf) for leaf in range(101, 500)),
        (7, 7),
        (1, 0),
    ]
    with scratch_tables(spark, "graph") as scratch:
        labels = dict(
            connected_components(
                dataframe_from_rows(spark, "a bigint, b bigint", edges), scratch
            ).collect()
        )
    components = brute.components(labels, edges)
    assert len(labels) == 441 and len(set(labels.values())) == 2
    assert all(label in components[node] for node, label in labels.items())


def test_rejects_invalid_settings():
    with pytest.raises(ValueError):
        SimilaritySettings(percent=0)


def test_templated_texts_are_not_recompared_in_every_cell(spark, monkeypatch):
    def spy_hamming_distances(sketch, others, original=jaccard_join.hamming_distances):
        n_comparisons.add(len(others))
        return original(sketch, others)

    n_comparisons = spark.sparkContext.accumulator(0)
    template = generate_text(0, 300).split()
    rng = random.Random(0)
    monkeypatch.setattr(jaccard_join, "hamming_distances", spy_hamming_distances)
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", 16)
    rows = [
        (
            doc_id,
            " ".join(
                word + rng.choice("abc") * (position % 20 == 5)
                for position, word in enumerate(template)
            ),
        )
        for doc_id in range(300)
    ]
    pairs_df, _ = jaccard_join.find_similar_pairs(documents(spark, rows))
    assert_rows_equal(
        pairs_df, [(*pair, jaccard) for pair, jaccard in brute.links(rows).items()]
    )
    assert pairs_df.count() < n_comparisons.value <= 1.1 * 300 * 299 / 2
