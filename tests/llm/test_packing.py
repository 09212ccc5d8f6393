"""Tests that packing includes every document token exactly once and uses a near-minimal number of sequences."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tartan.errors import InvalidSettings
from tartan.frames import dataframe_from_columns
from tartan.llm import queries
from tartan.llm.packing import pack_documents, pack_lengths, pack_sum_of_squares
from tartan.llm.token_files import get_tokenizer_path
from tests.comparison import assert_rows_equal
from tests.llm import brute_force as brute
from tests.llm.samples import documents, make_edge_case_rows, read_table_rows
from tests.llm.test_token_files import expected_token_ids


def expected_pieces(rows, capacity: int) -> list[tuple]:
    """Return the expected (doc_id, piece, start, token ids) tuple for each document piece."""
    encoded = [
        (doc_id, [*expected_token_ids(text, queries.WORD_VOCABULARY), 1])
        for doc_id, text in rows
    ]
    return [
        (doc_id, start // capacity, start, ids[start : start + capacity])
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    ]


def validate_and_count_sequences(placements_df, capacity: int) -> int:
    """Assert that sequences are numbered from 0, contiguous and within capacity, then return their count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        placements_df.select("sequence_id", "offset", "length").collect()
    ):
        assert sequence_lengths[sequence_id] == offset
        sequence_lengths[sequence_id] += length
    assert (
        list(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 24).flatmap(
        lambda n: st.tuples(st.just(n), st.lists(st.integers(1, n), max_size=60))
    )
)
def test_each_placement_minimizes_sum_of_squares(case):
    capacity, lengths = case
    gaps = []
    for length, sequence_id, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths, dtype=int), capacity)
    ):

        def score_placement(candidate: int) -> tuple[int, int]:
            gap_counts = Counter(
                gap - length * (index == candidate) for index, gap in enumerate(gaps)
            )
            return (
                sum(count**2 for gap, count in gap_counts.items() if gap),
                gaps[candidate],
            )

        if candidates := [index for index, gap in enumerate(gaps) if gap >= length]:
            assert sequence_id in candidates and score_placement(sequence_id) == min(
                map(score_placement, candidates)
            )
        else:
            assert sequence_id == len(gaps)
            gaps.append(capacity)
        assert offset == capacity - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_sum_of_squares_prefers_distinct_gap_sizes_over_best_fit():
    sequence_ids, _ = pack_sum_of_squares(np.array([9, 7, 6, 2]), 10)
    assert sequence_ids.tolist() == [0, 1, 2, 2]


@pytest.mark.parametrize("hot_length", [3, 250, 530])
def test_sharded_sequence_count_is_close_to_global_best_fit_decreasing(
    spark, hot_length
):
    random_lengths = np.minimum(
        np.random.default_rng(0).lognormal(5, 1, 8000).astype(int) + 1, 1024
    )
    lengths = np.append(random_lengths, np.full(4000, hot_length))
    pieces_df = dataframe_from_columns(
        spark, "piece_id bigint, length bigint", np.arange(len(lengths)), lengths
    )
    placements_df = pieces_df.join(
        pack_lengths(pieces_df, 1024, shard_pieces=1000), "piece_id"
    )
    assert placements_df.count() == len(lengths)
    assert validate_and_count_sequences(
        placements_df, 1024
    ) <= 1.002 * brute.best_fit_decreasing(lengths.tolist(), 1024)


def test_query_matches_tokenizer_and_reaches_lower_bound(spark, larger_dir):
    pieces = expected_pieces(read_table_rows(larger_dir), 4096)
    result_df = queries.packed_sequences(spark, larger_dir)
    assert result_df.schema.simpleString() == (
        "struct<doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint>"
    )
    expected = [
        (*piece_key, len(ids), zlib.crc32(np.array(ids, dtype="<u4")))
        for *piece_key, ids in pieces
    ]
    assert_rows_equal(result_df.drop("sequence_id", "offset"), expected)
    assert validate_and_count_sequences(result_df, 4096) == math.ceil(
        sum(len(ids) for *_, ids in pieces) / 4096
    )


def test_edge_case_rows_round_trip_through_padded_sequences(spark):
    rows = [
        *make_edge_case_rows(),
        (9, "Made up: <|endoftext|> 100 It's"),
        (10, " a" * 63),
        (11, " a" * 64),
    ]
    packing = pack_documents(
        documents(spark, rows),
        get_tokenizer_path(queries.WORD_VOCABULARY),
        64,
        shard_pieces=500,
    )
    actual_pieces = Counter()
    for sequence in packing.sequences(pad_id=-1).collect():
        assert sequence.ids[sequence.length :] == [-1] * (64 - sequence.length)
        bounds = [*sequence.offsets, sequence.length]
        actual_pieces.update(
            (doc_id, tuple(sequence.ids[start:end]))
            for doc_id, start, end in zip(sequence.doc_ids, bounds, bounds[1:])
        )
    assert actual_pieces == Counter(
        (doc_id, tuple(ids)) for doc_id, *_, ids in expected_pieces(rows, 64)
    )


def test_empty_table_returns_no_sequences_and_invalid_capacity_is_rejected(spark):
    tokenizer_path = get_tokenizer_path(queries.WORD_VOCABULARY)
    assert (
        pack_documents(documents(spark, []), tokenizer_path).sequences().collect() == []
    )
    with pytest.raises(InvalidSettings):
        pack_documents(documents(spark, []), tokenizer_path, capacity=0)
