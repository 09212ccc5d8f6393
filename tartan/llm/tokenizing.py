"""Executor-side text encoding with `tokenizers`, cached so that each distinct word is tokenized once."""

import json
import os
from collections.abc import Callable
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from tartan.llm.text import lengths_to_offsets, concat_ranges, runs_of, text_bytes

# The cache is cleared when its pieces and their token ids exceed this size.
MAX_CACHE_BYTES = 32 << 20
ENCODE_BATCH_BYTES = 1 << 16
WORDS_PER_CALL = 64
LETTER, PUNCTUATION, VISIBLE = 1, 2, 4
# UTF-8 lead bytes of non-ASCII whitespace characters.
WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
BYTE_CLASS_FLAGS = np.array(
    [
        LETTER * (chr(byte) in ascii_letters)
        | PUNCTUATION * (chr(byte) in punctuation)
        | VISIBLE * (byte > 0x20 and byte not in WHITESPACE_LEAD_BYTES)
        for byte in range(256)
    ],
    dtype=np.uint8,
)
# Normalizers and pre-tokenizer regex used by tokenizers that mark word endings and drop whitespace.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
# The regex above always splits a digit into its own token.
WORD_SEPARATOR = " 0 "

Encoded = tuple[np.ndarray, np.ndarray]
"""The concatenated token ids of several strings, and the offsets that delimit each string."""


def _is_standard_byte_level_bpe(tokenizer: Tokenizer) -> bool:
    """Check for a plain BPE model with full byte coverage and no preprocessing beyond the standard byte-level regex."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    if not (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and isinstance(model, BPE)
    ):
        return False
    options = (
        pre_tokenizer.add_prefix_space,
        model.dropout,
        model.continuing_subword_prefix,
        model.end_of_word_suffix,
    )
    covers_all_bytes = None not in map(model.token_to_id, ByteLevel.alphabet())
    return tokenizer.normalizer is None and not any(options) and covers_all_bytes


def _collapses_whitespace(config: dict) -> bool:
    """Check whether the BPE model receives the same words regardless of the amount of whitespace between them."""
    normalizers = (config["normalizer"] or {}).get("normalizers")
    first_step, *other_steps = (config["pre_tokenizer"] or {}).get("pretokenizers") or [
        None
    ]
    uses_word_pre_tokenizer = first_step == WORD_PRE_TOKENIZER and [
        step["type"] for step in other_steps
    ] == ["ByteLevel"]
    return (
        normalizers == WORD_NORMALIZERS
        and uses_word_pre_tokenizer
        and not config["model"].get("dropout")
    )


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of byte positions where text can be split without changing byte-level or word regex matches.

    Splits are safe before a space and on both sides of a line feed, provided a visible character follows. They are
    also safe between a letter and punctuation.
    """
    byte_classes = BYTE_CLASS_FLAGS.take(data)
    # Clear the flags on each text's first byte so that it is not treated as adjacent to the previous text.
    byte_classes[offsets[offsets < len(data)]] = 0
    next_is_visible = (byte_classes[1:] & VISIBLE) > 0
    line_feed_mask = (data[:-1] == 0x0A) & next_is_visible
    split_mask = np.zeros(len(data), dtype=bool)
    split_mask[:-1] = line_feed_mask | (data[:-1] == 0x20) & next_is_visible
    split_mask[1:] |= line_feed_mask | ((byte_classes[:-1] & LETTER) > 0) & (
        (byte_classes[1:] & PUNCTUATION) > 0
    )
    return split_mask


def slice_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy string array of the UTF-8 bytes between consecutive offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


class PieceCache:
    """Caches token ids per text piece, calling `encode_pieces` only for distinct cache misses."""

    def __init__(
        self, encode_pieces: Callable[[pa.Array], Encoded], max_bytes: int | None = None
    ):
        self._encode_pieces = encode_pieces
        self._max_bytes = max_bytes
        self._forget()

    def encode(self, texts: pa.Array, split_mask: np.ndarray) -> Encoded:
        """Encode `texts`, starting a new piece at each byte where `split_mask` is true."""
        data, offsets = text_bytes(texts)
        is_boundary = np.append(split_mask, True)
        is_boundary[offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = slice_strings(data, piece_offsets).dictionary_encode()
        cache_indices = self._look_up(pieces.dictionary)
        starts = self._offsets[cache_indices]
        piece_indices = pieces.indices.to_numpy()
        lengths = (self._offsets[cache_indices + 1] - starts).take(piece_indices)
        ids = self._ids.take(concat_ranges(starts.take(piece_indices), lengths))
        return ids, lengths_to_offsets(lengths)[np.searchsorted(piece_offsets, offsets)]

    def _look_up(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, encoding and caching any misses. `pieces` must be distinct."""
        if self._pieces.nbytes + self._ids.nbytes > (
            self._max_bytes or MAX_CACHE_BYTES
        ):
            self._forget()
        cache_indices = np.full(len(pieces) + 1, -1)
        cache_indices[
            pc.index_in(self._pieces, pieces).fill_null(len(pieces)).to_numpy()
        ] = np.arange(len(self._pieces))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        if len(misses):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            ids, offsets = self._encode_pieces(new_pieces := pieces.take(misses))
            self._pieces = pa.concat_arrays([self._pieces, new_pieces])
            self._offsets = np.concatenate(
                [self._offsets, offsets[1:] + len(self._ids)]
            )
            self._ids = np.concatenate([self._ids, ids])
        return cache_indices[:-1]

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids, self._offsets = np.empty(0, dtype=np.uint32), np.zeros(
            1, dtype=np.int64
        )


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    If `plain_specials` is true, special token strings are encoded as ordinary text.
    """

    def __init__(self, tokenizer_json: str, plain_specials: bool = False):
        # Disable tokenizer parallelism because Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain_specials
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        added_tokens = [
            token for token in added_tokens if not (plain_specials and token.special)
        ]
        self._added = [token.content for token in added_tokens]
        self.keeps_bytes = _is_standard_byte_level_bpe(self._tokenizer)
        self._may_cut = self.keeps_bytes or (
            _collapses_whitespace(json.loads(tokenizer_json))
            and not any(token.normalized for token in added_tokens)
        )
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._cache = PieceCache(self.encode_pieces)

    def encode(self, texts: pa.Array) -> Encoded:
        """Return the token ids and offsets for `texts`."""
        return self._cache.encode(texts, self.cuts_in(texts))

    def cuts_in(self, texts: pa.Array) -> np.ndarray:
        """Return the safe split mask. Added tokens match before the regex, so texts containing one are not split."""
        data, offsets = text_bytes(texts)
        split_mask = _find_safe_split_points(data, offsets) & self._may_cut
        for token in self._added:
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                split_mask[offsets[row] : offsets[row + 1]] = False
        return split_mask

    def encode_pieces(self, pieces: pa.Array) -> Encoded:
        """Encode non-empty strings, bypassing the cache. Words are concatenated to halve their encoding cost."""
        data, offsets = text_bytes(pieces)
        is_word = (self.cuts_in(pieces) & (data == 0x20))[offsets[:-1]]
        if not self.keeps_bytes:
            is_word &= ~pc.match_substring(pieces, WORD_SEPARATOR.strip()).to_numpy(
                zero_copy_only=False
            )
        encode_words = (
            self._encode_adjoining if self.keeps_bytes else self._encode_separated
        )
        word_ids, word_offsets = (encode_words if is_word.any() else self._encode_each)(
            pieces.filter(is_word)
        )
        other_ids, other_offsets = self._encode_each(pieces.filter(~is_word))
        merged_offsets = np.concatenate(
            [word_offsets[:-1], other_offsets + len(word_ids)]
        )
        merged_indices = (
            np.where(is_word, is_word.cumsum(), is_word.sum() + (~is_word).cumsum()) - 1
        )
        lengths = np.diff(merged_offsets)[merged_indices]
        return np.concatenate([word_ids, other_ids])[
            concat_ranges(merged_offsets[merged_indices], lengths)
        ], lengths_to_offsets(lengths)

    def _encode_each(self, pieces: pa.Array) -> Encoded:
        id_lists = [
            encoding.ids
            for row_slice in runs_of(pieces, ENCODE_BATCH_BYTES)
            for encoding in self._tokenizer.encode_batch_fast(
                pieces[row_slice].to_pylist(), add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), np.uint32
        ), lengths_to_offsets(list(map(len, id_lists)))

    def _encode_adjoining(self, words: pa.Array) -> Encoded:
        """Encode concatenated words with a byte-preserving tokenizer, recovering word boundaries from token lengths."""
        data, offsets = text_bytes(words)
        ids, _ = self._encode_each(
            slice_strings(data, np.append(offsets[:-1:WORDS_PER_CALL], offsets[-1]))
        )
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_separated(self, words: pa.Array) -> Encoded:
        """Encode words with a separator token marking each boundary, for tokenizers that do not preserve bytes."""
        empty_string, separator = (
            pa.scalar(text, words.type) for text in ("", WORD_SEPARATOR)
        )
        data, offsets = text_bytes(
            pc.binary_join_element_wise(words, empty_string, separator)
        )
        ids, _ = self._encode_each(
            slice_strings(data, np.append(offsets[:-1:WORDS_PER_CALL], offsets[-1]))
        )
        [separator_id] = self._tokenizer.encode(
            WORD_SEPARATOR, add_special_tokens=False
        ).ids
        separator_positions = np.flatnonzero(ids == separator_id)
        return np.delete(ids, separator_positions), np.append(
            0, separator_positions - np.arange(len(separator_positions))
        )
