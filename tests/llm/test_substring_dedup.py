"""Tests comparing BWT merging with a full suffix sort, and substring deduplication with brute-force window counts."""

import hashlib
import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tartan.llm import anchors, bwt, queries
from tartan.llm.substring_dedup import remove_repeated_strings
from tartan.llm.text import text_bytes
from tests.comparison import assert_rows_equal
from tests.llm import brute_force as brute
from tests.llm.samples import documents, make_edge_case_rows, read_table_rows

BYTES_STRATEGY = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=30).map(
    bytes
)
SHARDS_STRATEGY = st.lists(
    st.lists(BYTES_STRATEGY, min_size=1, max_size=4), min_size=1, max_size=4
)


def suffixes_by_row(transform: bwt.BurrowsWheelerTransform) -> list[bytes]:
    """Recover the suffixes by naive BWT inversion: repeatedly prepend each row's preceding byte and sort."""
    last_column = [
        () if row in transform.start_rows else (byte,)
        for row, byte in enumerate(transform.preceding)
    ]
    suffixes = [b""] * len(last_column)
    for _ in range(transform.lengths.max()):
        suffixes = sorted(
            bytes(byte) + suffix if byte else b""
            for byte, suffix in zip(last_column, suffixes)
        )
    return suffixes


@settings(deadline=None)
@given(SHARDS_STRATEGY, st.integers(1, 40))
def test_bwt_merge_sorts_suffixes_and_computes_lcp_array(shards, depth):
    transforms = [bwt.transform(*text_bytes(pa.array(strings))) for strings in shards]
    for strings, transform in zip(shards, transforms):
        assert suffixes_by_row(transform) == sorted(
            text[start:] for text in strings for start in range(len(text) + 1)
        )
    suffixes = sum(map(suffixes_by_row, transforms), [])
    merged_bwt = bwt.MergedTransform(transforms, depth)
    merged_suffixes = [suffixes[row][:depth] for row in merged_bwt.interleave]
    assert merged_suffixes == sorted(merged_suffixes) and sorted(
        merged_bwt.interleave
    ) == list(range(len(suffixes)))
    assert merged_bwt.common_prefixes(depth).tolist() == [
        0,
        *(
            len(commonprefix(pair))
            for pair in zip(merged_suffixes, merged_suffixes[1:])
        ),
    ]


@settings(deadline=None)
@given(
    st.lists(BYTES_STRATEGY, min_size=1, max_size=4),
    st.integers(1, 20),
    st.integers(1, 20),
)
def test_chunks_cover_each_window_once_and_equal_windows_share_anchor(
    strings, size_a, size_b
):
    anchor_bytes, window_bytes = sorted((size_a, size_b))
    strings = [text + b"\1" * window_bytes for text in strings]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(anchors, "STEP_WINDOWS", 7)
        chunks = anchors.split_by_anchor(
            *text_bytes(pa.array(strings)), window_bytes, anchor_bytes
        )
    positions, anchor_by_window = [], {}
    for text_index, start, length, anchor, may_repeat in zip(*chunks.values()):
        window_starts = range(start, start + length - window_bytes + 1)
        windows = {
            strings[text_index][offset : offset + window_bytes]
            for offset in window_starts
        }
        positions += [(text_index, offset) for offset in window_starts]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert length <= 3 * window_bytes and (
            may_repeat or len(windows) == len(window_starts)
        )
    assert positions == [
        (text_index, offset)
        for text_index, text in enumerate(strings)
        for offset in range(len(text) - window_bytes + 1)
    ]


def assert_matches_brute_force(spark, rows, min_bytes: int, **options) -> None:
    result_df = remove_repeated_strings(documents(spark, rows), min_bytes, **options)
    assert_rows_equal(
        result_df.withColumn("spans", F.size("spans")),
        brute.remove_duplicate_substrings(rows, min_bytes),
    )


def test_boundary_lengths_and_edge_case_rows_match_brute_force(spark):
    letters = "".join(np.random.default_rng(0).choice(list("abcdefgh"), 2000))
    texts = [
        *(f"{delimiter}{letters[:199]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{letters[200:400]}{delimiter}" for delimiter in "34"),
        f"{letters[400:650]}-{letters[400:650]}",
        letters[700:850],
        letters[850:1000],
        letters[700:1000],
        "q" * 200,
        "r" * 201,
        letters[1000:1150] * 2 + letters[1000:1050],
        *(letters[1200:1450] + accented for accented in "éè"),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts, 100), *make_edge_case_rows()], 200
    )


def test_splitting_skewed_anchor_preserves_exact_results(spark):
    rng = random.Random(0)
    texts = [
        "a line that all texts share".join(f"{rng.getrandbits(12):012b}" for _ in "12")
        for _ in range(300)
    ]
    texts += texts[:1] * 200 + ["=" * length for length in range(44, 90)]
    assert_matches_brute_force(spark, list(enumerate(texts)), 44, bucket_bytes=2000)


def test_empty_table_produces_empty_result(spark):
    assert_matches_brute_force(spark, [], 200)


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute.remove_duplicate_substrings(read_table_rows(sample_dir), 200)
    expected_digests = [
        (*fields, hashlib.sha256(cleaned_bytes).hexdigest())
        for *fields, cleaned_bytes in expected
    ]
    assert_rows_equal(queries.deduplicated_strings(spark, sample_dir), expected_digests)
