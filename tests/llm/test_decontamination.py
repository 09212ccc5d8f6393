"""Test that the latent space matches an exact SVD, retrieval matches brute force, and paraphrases are detected."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tartan.frames import dataframe_from_rows
from tartan.llm import decontamination, latent, queries
from tartan.llm.decontamination import (
    LeakSettings,
    contamination_report,
    drop_contaminated,
    find_leaks,
    weighted_lcs,
    longest_common_substring_length,
)
from tests.llm import brute_force as brute
from tests.llm.samples import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def embed_in_random_text(seed: int, passage: str) -> str:
    return f"{generate_text(5000 + seed, 20 + seed % 37)} {passage} {generate_text(6000 + seed, 50)}"


def test_weighted_lcs_and_longest_common_substring():
    matches = np.array(list("abcbdab"))[:, None] == np.array(list("bdcaba"))
    assert (
        weighted_lcs(matches, np.ones(7)) == 4
        and longest_common_substring_length(matches) == 2
    )
    assert weighted_lcs(matches, np.array([9, 1, 1, 1, 1, 1, 1])) == 11


def test_randomised_svd_matches_exact_svd(spark):
    texts = [generate_text(seed % 4, 30) for seed in range(12)] + ["", "ba"]
    texts_df = dataframe_from_rows(
        spark, "text string, weight double", [(text, 1.0) for text in texts]
    )
    (idf, _), passages = latent.compute_idf(texts_df), latent.Passages(pa.array(texts))
    vocabulary = np.unique(latent.to_term_ids(passages.words))
    blocks = (passages.blocks[:, :, None] == vocabulary).sum(axis=1) * idf[vocabulary]
    matrix = (blocks[:-1] + blocks[1:])[passages.exists]
    matrix /= np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
    singular_values, vectors = latent.randomised_svd(texts_df, idf, vocabulary, rank=6)
    assert singular_values == pytest.approx(np.linalg.svd(matrix).S[:6], rel=1e-4)
    assert np.linalg.norm(matrix @ vectors, axis=0) == pytest.approx(
        singular_values, rel=1e-4
    )


def test_latent_space_is_fitted_on_all_passages_of_large_corpus(spark, monkeypatch):
    def svd_spy(texts, idf, vocabulary, rank):
        singular_values, vectors = latent.randomised_svd(texts, idf, vocabulary, rank)
        svd_calls.append((idf, vocabulary, singular_values))
        return singular_values, vectors

    svd_calls = []
    item = generate_text(0, 40)
    texts = [generate_text(seed, 3000) for seed in range(1, 101)]
    monkeypatch.setattr(decontamination, "randomised_svd", svd_spy)
    find_leaks(
        documents(spark, list(enumerate(texts))),
        dataframe_from_rows(spark, ITEMS_SCHEMA, [(1, item)]),
    )
    [(idf, vocabulary, singular_values)], passages = svd_calls, latent.Passages(
        pa.array([item, *texts])
    )
    weights = np.where(
        passages.text[:-1] == 0,
        1,
        (passages.text == 0).sum() / (passages.text > 0).sum(),
    )
    blocks = (passages.blocks[:, :, None] == vocabulary).sum(axis=1) * idf[vocabulary]
    matrix = (blocks[:-1] + blocks[1:]) * (passages.scales(idf) * np.sqrt(weights))[
        :, None
    ]
    assert singular_values**2 == pytest.approx(
        np.linalg.svdvals(matrix) ** 2, rel=1e-4, abs=1e-6
    )


def test_query_flags_exactly_the_documents_containing_benchmark_items(
    spark, larger_dir
):
    rows = read_table_rows(larger_dir)
    expected = brute.find_verbatim_leaks(
        rows, read_table_rows(larger_dir, "benchmark", ("item_id", "text"))
    )
    report = queries.benchmark_leaks(spark, larger_dir).collect()
    assert len(report) == len(rows) and len(expected) > 10
    assert {(row.doc_id, row.item_id) for row in report if row.contaminated} == expected


def test_paraphrase_recall_when_benchmark_exceeds_svd_rank_and_part_bytes(spark):
    items = [
        (item_id, generate_text(item_id, 20 + item_id % 40)) for item_id in range(400)
    ]
    rows = [
        (
            key,
            embed_in_random_text(
                key, replace_random_words(text, key, len(text.split()) // 4)
            ),
        )
        for key, text in items
    ]
    clean_rows = [(1000 + seed, generate_text(9000 + seed, 300)) for seed in range(100)]
    settings = LeakSettings(part_bytes=80_000)
    leaks = find_leaks(
        documents(spark, rows + clean_rows),
        dataframe_from_rows(spark, ITEMS_SCHEMA, items),
        settings=settings,
    ).collect()
    assert all(leak.doc_id == leak.item_id for leak in leaks) and len(
        leaks
    ) >= 0.97 * len(items)


def test_partial_match_requires_answer_but_long_exact_match_does_not(spark):
    question = generate_text(1, 40).split()
    long_item = generate_text(2, 300)
    partial_match = " ".join(
        word if i % 16 < 9 else "other" for i, word in enumerate(question[:36])
    )
    items = [(1, " ".join(question), "Forty-two"), (2, long_item, None)]
    benchmark_df = dataframe_from_rows(spark, f"{ITEMS_SCHEMA}, gold string", items)
    passages = [
        partial_match,
        f"{partial_match}: forty two.",
        "forty two",
        ", ".join(long_item.split()[100:130]).replace("é", "É"),
    ]
    docs_df = documents(
        spark,
        [
            (key, embed_in_random_text(key, passage))
            for key, passage in enumerate(passages)
        ],
    )
    leaks_df = find_leaks(docs_df, benchmark_df, "gold").select(
        "doc_id", "item_id", "longest_run", "answer_found"
    )
    assert sorted(map(tuple, leaks_df.collect())) == [
        (1, 1, 9, True),
        (3, 2, 30, False),
    ]


def generate_cjk_text(seed: int, n_chars: int) -> str:
    return "".join(
        map(chr, random.Random(seed).choices(range(0x4E00, 0x5600), k=n_chars))
    )


def reverse_clauses(text: str) -> str:
    words = text.split()
    return ", ".join(
        " ".join(words[start : start + 8])
        for start in reversed(range(0, len(words), 8))
    )


def test_detects_short_cjk_reordered_and_long_items_without_false_positives(spark):
    short_items = [(key, generate_text(key, 3 + key % 9)) for key in range(90)]
    cjk_items = [
        (
            key,
            f"{generate_cjk_text(key, 25)}\N{FULLWIDTH COMMA}{generate_cjk_text(5 * key, 35)}",
        )
        for key in range(100, 120)
    ]
    items_to_reorder = [
        (key, generate_text(key, 20 + key % 40)) for key in range(200, 300)
    ]
    long_item = generate_text(400, 1500)
    rows = [(key, embed_in_random_text(key, text)) for key, text in short_items]
    rows += [
        (
            key,
            generate_cjk_text(key + 1000, 70) + text + generate_cjk_text(key + 2000, 9),
        )
        for key, text in cjk_items
    ]
    rows += [
        (key, embed_in_random_text(key, reverse_clauses(text)))
        for key, text in items_to_reorder
    ]
    rows += [
        (400, embed_in_random_text(0, replace_random_words(long_item, 0, 300))),
        (401, " ".join(long_item.split()[:300])),
    ]
    clean_rows = [
        (
            1000 + seed,
            f"{generate_text(9000 + seed, 200)} {generate_cjk_text(9000 + seed, 200)}",
        )
        for seed in range(100)
    ]
    benchmark_df = dataframe_from_rows(
        spark,
        ITEMS_SCHEMA,
        [*short_items, *cjk_items, *items_to_reorder, (400, long_item)],
    )
    leaks = {
        (row.doc_id, row.item_id): row
        for row in find_leaks(
            documents(spark, rows + clean_rows), benchmark_df
        ).collect()
    }

    assert {pair for pair in leaks if pair[1] < 100} == brute.find_verbatim_leaks(
        rows + clean_rows, short_items
    )
    assert set(leaks) == {(key, min(key, 400)) for key, _ in rows}
    assert [leaks[key, 400].lcs_share for key in (400, 401)] == pytest.approx(
        [0.8, 0.2], abs=0.02
    )


def test_common_phrase_requires_full_document_match_and_highest_item_id_breaks_ties(
    spark,
):
    rows = [
        (1, "Of the!"),
        (2, f"{generate_text(1, 30)} {generate_text(2, 30)}"),
        *((key, "of the " * 50) for key in range(3, 9)),
    ]
    docs_df = documents(spark, rows)
    items = [(7, "of the"), (9, generate_text(1, 30)), (8, generate_text(2, 30))]
    report_df = contamination_report(
        docs_df, find_leaks(docs_df, dataframe_from_rows(spark, ITEMS_SCHEMA, items))
    ).filter("contaminated")
    assert sorted(report_df.select("doc_id", "n_items", "item_id").collect()) == [
        (1, 1, 7),
        (2, 2, 9),
    ]


def test_handles_edge_case_rows_and_items(spark, odd_dir):
    docs_df = documents(spark, make_edge_case_rows() + make_edge_case_rows()[-1:])
    leaks_df = find_leaks(docs_df, queries.read_table(spark, odd_dir, "benchmark"))
    report = contamination_report(docs_df, leaks_df).collect()
    assert len(report) == docs_df.count()
    assert [
        (row.doc_id, row.n_items, row.item_id) for row in report if row.contaminated
    ] == [(2**62, 1, 1)] * 2
    clean_df = drop_contaminated(docs_df, leaks_df)
    assert clean_df.columns == docs_df.columns and clean_df.count() == len(report) - 2


@pytest.mark.parametrize(
    "rows, items",
    [([], [(1, generate_text(1, 20))]), ([(1, "a b")], []), ([(1, "a ?")], [(1, "?")])],
)
def test_empty_tables_and_punctuation_only_items_yield_no_leaks(spark, rows, items):
    assert (
        find_leaks(
            documents(spark, rows), dataframe_from_rows(spark, ITEMS_SCHEMA, items)
        ).collect()
        == []
    )
