"""Tests that the tokenizer's token IDs round-trip exactly through token files."""

import zlib
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from tartan.errors import StateConflict, TartanError
from tartan.llm import queries, tokenizing
from tartan.llm.bit_packing import TokenReader, TokenWriter, min_bit_width, pack
from tartan.llm.token_files import (
    read_index,
    read_tokens,
    get_tokenizer_path,
    write_tokens,
)
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

FRAGMENTS = [
    *" \n\t\r'sa.Z9-é\xa0\x85\u2003\u3000\x1f\x00",
    "  ",
    "\n\n",
    "'ll",
    "the",
    "<|endoftext|>",
    "日本",
]


@cache
def library_and_encoder(name: str) -> tuple[Tokenizer, tokenizing.Encoder]:
    path = get_tokenizer_path(name)
    return Tokenizer.from_file(path), tokenizing.Encoder(
        Path(path).read_text(encoding="utf-8")
    )


def expected_token_ids(text: str | None, name: str = queries.VOCABULARY) -> list[int]:
    return library_and_encoder(name)[0].encode(text or "", add_special_tokens=False).ids


def serialize_token_ids(ids, bit_width: int, block_size: int) -> pa.Buffer:
    writer = TokenWriter(stream := pa.BufferOutputStream(), bit_width, block_size)
    for chunk in np.array_split(np.array(ids, dtype=np.uint32), 3):
        writer.append(chunk)
    writer.finish()
    return stream.getvalue()


def test_ids_are_packed_with_minimum_bit_width():
    assert [
        min_bit_width(vocab_size) for vocab_size in (1, 2, 3, 32000, 65536, 65537)
    ] == [1, 1, 2, 15, 16, 17]
    assert pack(np.array([1, 2, 7]), 3) == bytes([0b11010001, 0b1])


@settings(deadline=None)
@given(st.integers(1, 32), st.integers(1, 20), st.data())
def test_id_ranges_round_trip_at_any_bit_width(bit_width, block_size, data):
    ids = data.draw(st.lists(st.integers(0, 2**bit_width - 1), max_size=70))
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    reader = TokenReader(
        pa.BufferReader(serialize_token_ids(ids, bit_width, block_size))
    )
    assert (
        reader.read(0, reader.n_ids).tolist() == ids
        and reader.read(start, stop - start).tolist() == ids[start:stop]
    )


def test_rejects_oversized_ids_truncated_files_and_out_of_bounds_reads():
    with pytest.raises(TartanError, match="does not fit"):
        serialize_token_ids([8], 3, 4)
    with pytest.raises(TartanError, match="incomplete"):
        TokenReader(pa.BufferReader(serialize_token_ids(range(100), 7, 8)[:-9]))
    with pytest.raises(TartanError, match="not among"):
        TokenReader(pa.BufferReader(serialize_token_ids([1, 2], 3, 4))).read(1, 2)


@pytest.mark.parametrize("name", [queries.VOCABULARY, "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = library_and_encoder(name)[1].encode(pa.array(texts))
    assert [chunk.tolist() for chunk in np.split(ids, offsets[1:-1])] == [
        expected_token_ids(text, name) for text in texts
    ]


def test_cache_eviction_does_not_affect_encoding(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", 3000)
    for text in (generate_text(seed, 150) for seed in range(4)):
        assert library_and_encoder(queries.VOCABULARY)[1].encode(pa.array([text]))[
            0
        ].tolist() == expected_token_ids(text)


def test_query_matches_reference_tokenizer(spark, sample_dir, tmp_path):
    expected, offset = [], 0
    for doc_id, text in sorted(read_table_rows(sample_dir)):
        ids = np.array([*expected_token_ids(text), 0], dtype="<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert_rows_equal(
        queries.packed_token_ids(spark, sample_dir, str(tmp_path)), expected
    )
    file_sizes = [path.stat().st_size for path in (tmp_path / "tokens").iterdir()]
    assert len(file_sizes) > 1 and 2 * offset < sum(
        file_sizes
    ) < 2 * offset + 100 * len(file_sizes)


@pytest.mark.parametrize("sort_by_id", [True, False])
def test_edge_case_rows_round_trip(spark, tmp_path, sort_by_id):
    output_dir = str(tmp_path / "a folder")
    rows = make_edge_case_rows()
    index_df = write_tokens(
        documents(spark, rows),
        output_dir,
        get_tokenizer_path(queries.VOCABULARY),
        70_000,
        sort_by_id,
    )
    token_rows = read_tokens(index_df, output_dir).orderBy("start").collect()
    assert sorted((str(row.doc_id), row.ids) for row in token_rows) == sorted(
        (str(doc_id), [*expected_token_ids(text), 70_000]) for doc_id, text in rows
    )
    assert [row.start for row in token_rows] == np.cumsum(
        [0, *(len(row.ids) for row in token_rows[:-1])]
    ).tolist()
    doc_ids = [doc_id for doc_id, _ in rows]
    assert [row.doc_id for row in token_rows] == (
        sorted(doc_ids, key=lambda doc_id: (doc_id is not None, doc_id))
        if sort_by_id
        else doc_ids
    )

    subset_df = read_tokens(
        read_index(spark, output_dir).filter("doc_id IN (-7, 4)"), output_dir
    )
    assert sorted(subset_df.collect()) == sorted(
        row for row in token_rows if row.doc_id in (-7, 4)
    )
    with pytest.raises(StateConflict):
        write_tokens(
            documents(spark, rows), output_dir, get_tokenizer_path(queries.VOCABULARY)
        )


def test_failed_task_attempt_leaves_orphan_file_without_corrupting_output(
    spark, tmp_path, monkeypatch
):
    def finish_on_second_attempt(writer, original_finish=TokenWriter.finish):
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this attempt is made to fail")
        original_finish(writer)

    failing_writer_cls = type(
        "FailingWriter", (TokenWriter,), {"finish": finish_on_second_attempt}
    )
    monkeypatch.setattr("tartan.llm.token_files.TokenWriter", failing_writer_cls)
    rows = [(seed, generate_text(seed, 20)) for seed in range(30)]
    index_df = write_tokens(
        documents(spark, rows), str(tmp_path), get_tokenizer_path(queries.VOCABULARY)
    )
    assert_rows_equal(
        read_tokens(index_df, str(tmp_path)).drop("start"),
        [(doc_id, [*expected_token_ids(text), 0]) for doc_id, text in rows],
    )
    assert (
        len(list((tmp_path / "tokens").iterdir()))
        == 2 * index_df.select("file").distinct().count()
    )


def test_empty_table_produces_no_tokens(spark):
    assert queries.write_and_audit_tokens(documents(spark, [])).collect() == []
