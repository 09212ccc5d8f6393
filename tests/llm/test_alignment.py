"""Test that aligned streams match full-text tokenization, regardless of chunk boundaries or fragment merge order."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tartan.errors import InvalidSettings
from tartan.llm import queries
from tartan.llm.alignment import align_tokenizers
from tartan.llm.fragments import MISMATCH_CODE, TokenAligner, Fragment
from tartan.llm.text import runs_of
from tartan.llm.token_files import get_tokenizer_path
from tests.comparison import assert_rows_equal
from tests.llm import brute_force as brute
from tests.llm.samples import documents, make_edge_case_rows, read_table_rows
from tests.llm.test_token_files import FRAGMENTS

TEXT_FRAGMENTS = [
    *FRAGMENTS,
    "<s>",
    "<0x41>",
    "<unk>",
    " " * 17,
    "international",
    "\N{GRINNING FACE}",
    ");\r",
    "2024",
    "é́",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from([*TEXT_FRAGMENTS * 4, "\N{LOWER ONE EIGHTH BLOCK}"]),
    min_size=1,
    max_size=20,
).map("".join)


def get_tokenizer_paths() -> tuple[str, str]:
    return get_tokenizer_path(queries.VOCABULARY), get_tokenizer_path(
        queries.PIECE_MODEL
    )


@cache
def aligner() -> TokenAligner:
    return TokenAligner(
        Path(get_tokenizer_paths()[0]).read_text(encoding="utf-8"),
        Path(get_tokenizer_paths()[1]).read_bytes(),
    )


def expected_token_stream(text: str) -> list[int]:
    groups = brute.align_tokens(text, *get_tokenizer_paths())
    return [
        code
        for _, a_ids, b_ids in groups
        for code in [*(2 * a for a in a_ids), *(2 * b + 1 for b in b_ids)]
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY | st.text(min_size=1), min_size=1, max_size=4))
def test_word_level_alignment_matches_full_text_alignment(texts):
    codes, offsets = aligner().align(pa.array([f" {text}" for text in texts]))
    actual = [
        [] if MISMATCH_CODE in stream else stream.tolist()
        for stream in np.split(codes, offsets[1:-1])
    ]
    assert actual == [expected_token_stream(text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(TEXT_STRATEGY, st.integers(1, 9), st.data())
def test_fragment_merge_is_associative_and_reconstructs_full_stream(
    text, chunk_bytes, data
):
    fragments = [Fragment()]
    for chunk, start, end in aligner().chunks(f" {text}".encode(), chunk_bytes):
        codes = aligner().align(pa.array([chunk]))[0]
        split = data.draw(st.integers(start, end))
        fragments += [
            aligner().fragment(codes, start, split),
            aligner().fragment(codes, split, end),
            Fragment(),
        ]
    while len(fragments) > 1:
        index = data.draw(st.integers(0, len(fragments) - 2))
        fragments[index : index + 2] = [fragments[index] + fragments[index + 1]]
    [merged], expected = fragments, expected_token_stream(text)
    assert merged.is_faithful == bool(expected) and merged.suffix == b""
    assert (
        np.frombuffer((merged.prefix or b"") + merged.closed, "<u4").tolist()
        == expected
    )


def test_query_matches_brute_force_when_batches_are_split(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr("tartan.llm.alignment.RUN_BYTES", 100_000)
    actual_df = queries.token_alignments(spark, sample_dir)
    assert actual_df.columns == [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    ]
    assert [dtype for _, dtype in actual_df.dtypes] == ["bigint"] * 7 + ["string"]
    assert_rows_equal(
        actual_df,
        brute.build_alignment_report(
            read_table_rows(sample_dir), *get_tokenizer_paths()
        ),
    )


def test_batch_and_row_group_sizes_are_bounded_for_large_partition(spark, monkeypatch):
    # Synthetic data: 9 MB of random numbers in one partition, producing over 40 MB of token streams.
    texts = [
        " ".join(map(str, row))
        for row in np.random.default_rng(0).integers(1000, 9999, (300, 6000)).tolist()
    ]
    n_small = spark.sparkContext.accumulator(0)
    n_large = spark.sparkContext.accumulator(0)
    max_bytes = 5 << 20

    def runs_of_spy(batch, *args):
        (n_large if batch.nbytes > max_bytes else n_small).add(1)
        return runs_of(batch, *args)

    monkeypatch.setattr("tartan.llm.alignment.runs_of", runs_of_spy)
    monkeypatch.setattr("tartan.llm.digests.runs_of", runs_of_spy)
    docs_df = documents(spark, list(enumerate(texts))).coalesce(1)
    original_conf = spark.conf.getAll
    alignment = align_tokenizers(docs_df, *get_tokenizer_paths())
    report = sorted(queries.alignment_report(alignment).collect())
    assert n_large.value == 0 and n_small.value > 30
    [expected_last] = brute.build_alignment_report(
        [(299, texts[-1])], *get_tokenizer_paths()
    )
    assert [row.doc_id for row in report] == list(range(300))
    assert (report[-1][:5], report[-1].groups_sha256) == (
        expected_last[:5],
        expected_last[-1],
    )
    footers = [pq.read_metadata(path) for path in alignment.streams.inputFiles()]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    compressed_sizes = [group.column(1).total_compressed_size for group in row_groups]
    assert max(compressed_sizes) < max_bytes < sum(compressed_sizes)
    assert spark.conf.getAll == original_conf


def test_edge_case_rows_match_brute_force_with_multilevel_merge_tree(spark):
    # Synthetic texts. One has a character, far from its first chunk, that only one tokenizer round-trips.
    rows = [
        *make_edge_case_rows(),
        (9, "word " * 900 + "\N{LOWER ONE EIGHTH BLOCK}"),
        (10, "日本語の文。" * 400),
        (11, "<s> a"),
    ]
    alignment = align_tokenizers(
        documents(spark, rows), *get_tokenizer_paths(), chunk_bytes=333, fan_in=10
    )
    assert_rows_equal(
        queries.alignment_report(alignment),
        brute.build_alignment_report(rows, *get_tokenizer_paths()),
    )
    expected = [
        (doc_id, group_index, *group)
        for doc_id, text in rows
        if doc_id in (-7, 4, 10)
        for group_index, group in enumerate(
            brute.align_tokens(text, *get_tokenizer_paths())
        )
    ]
    assert_rows_equal(
        alignment.groups().filter("doc_id IN (-7, 1, 4, 9, 10)"), expected
    )


def test_tied_pairs_are_all_marked_best_and_invalid_utf8_yields_no_tokens(spark):
    # B emits one token per digit, so both numbers end in the same B token. The last text is deliberately invalid UTF-8.
    docs_df = spark.sql(
        "SELECT * FROM VALUES (1, '10'), (2, '20'), (3, string(X'61FF')) AS texts(doc_id, text)"
    )
    alignment = align_tokenizers(docs_df, *get_tokenizer_paths())
    assert [(row["count"], row.is_best) for row in alignment.link_counts.collect()] == [
        (1, True)
    ] * 2
    assert alignment.link_counts.select("b_id").distinct().count() == 1
    assert tuple(queries.alignment_report(alignment).filter("doc_id = 3").first()) == (
        3,
        0,
        0,
        0,
        0,
        0,
        0,
        "",
    )


def test_empty_input_yields_empty_report_and_lossy_tokenizer_is_rejected(spark):
    assert (
        queries.alignment_report(
            align_tokenizers(documents(spark, []), *get_tokenizer_paths())
        ).collect()
        == []
    )
    with pytest.raises(InvalidSettings):
        align_tokenizers(
            documents(spark, []),
            get_tokenizer_path(queries.WORD_VOCABULARY),
            get_tokenizer_paths()[1],
        )
