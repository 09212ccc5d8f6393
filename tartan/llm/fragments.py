"""Executor-side alignment of two tokenizations of the same bytes, with a monoid for merging partial results.

Token boundaries shared by both tokenizers split a text into *groups*. An aligned stream stores the groups in order,
each as its A tokens followed by its B tokens. A token is stored as the *code* 2 * id + side, where side is 0 for A and
1 for B. Every group has tokens from both sides, so a group ends wherever a B token is not followed by another B token.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tartan.errors import InvalidSettings
from tartan.llm.text import lengths_to_offsets, owners, concat_ranges, text_bytes
from tartan.llm.tokenizing import Encoded, Encoder, PieceCache, slice_strings

# Sentinel code for bytes that do not round-trip through one of the tokenizers.
MISMATCH_CODE = np.uint32(0xFFFFFFFF)
MAX_CACHE_BYTES = 40 << 20
SPACE_SIGN = "\N{LOWER ONE EIGHTH BLOCK}"
LINE_FEED = 0x0A
# Appended to a serialised SentencePiece model, this sets normalizer_spec.add_dummy_prefix to false.
NO_DUMMY_PREFIX = b"\x1a\x02\x18\x00"
NORMALIZER_PROBE = "A  \N{LATIN SMALL LIGATURE FI}\t\n "
# Bytes that a byte-level vocabulary maps to the same code point. The rest map to consecutive code points from U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _merge_into_group(left: bytes, right: bytes) -> bytes:
    codes = np.frombuffer(left + right, "<u4")
    return codes[np.argsort(codes & 1, kind="stable")].tobytes()


@dataclass(frozen=True)
class Fragment:
    """The tokens that end within a byte range, split into three streams. `+` merges adjacent ranges associatively.

    `prefix` runs up to the first shared token boundary, and its group may start before the range. `closed` holds the
    complete groups after it, and `suffix` holds the tokens after the last shared boundary. `prefix` is None if the
    range has no shared boundary. `Fragment()` is the identity element.
    """

    prefix: bytes | None = None
    closed: bytes = b""
    suffix: bytes = b""
    is_faithful: bool = True

    def __add__(self, other: "Fragment") -> "Fragment":
        if not (self.is_faithful and other.is_faithful):
            return Fragment(is_faithful=False)
        if other.prefix is None:
            return Fragment(
                self.prefix, self.closed, _merge_into_group(self.suffix, other.suffix)
            )
        boundary_group = _merge_into_group(self.suffix, other.prefix)
        if self.prefix is None:
            return Fragment(boundary_group, other.closed, other.suffix)
        return Fragment(
            self.prefix,
            b"".join([self.closed, boundary_group, other.closed]),
            other.suffix,
        )

    @classmethod
    def of(
        cls, codes: np.ndarray, end_offsets: np.ndarray, start: int, stop: int
    ) -> "Fragment":
        """Build a fragment from a stream of complete groups, keeping tokens whose end offset is in (start, stop]."""
        in_range = (end_offsets > start) & (end_offsets <= stop)
        bounds = end_offsets[group_bounds(codes)[1] - 1]
        bounds = bounds[(bounds > start) & (bounds <= stop)]
        if not len(bounds):
            return cls(suffix=codes[in_range].tobytes())
        masks = (
            end_offsets <= bounds[0],
            (end_offsets > bounds[0]) & (end_offsets <= bounds[-1]),
            end_offsets > bounds[-1],
        )
        return cls(*(codes[in_range & mask].tobytes() for mask in masks))


def group_bounds(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the exclusive end indices of each group's A tokens and B tokens in a stream of complete groups."""
    is_b = np.append((codes & 1).astype(bool), False)
    transitions = np.flatnonzero(is_b[1:] != is_b[:-1]) + 1
    return transitions[::2], transitions[1::2]


def _byte_level_tokens(tokenizer_json: str) -> pa.Array:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
    to_latin = {0x100 + index: byte for index, byte in enumerate(non_printable)}
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    tokens = {
        token_id: entry.translate(to_latin).encode("latin-1")
        for entry, token_id in vocab.items()
    }
    tokens |= {
        token_id: token.content.encode()
        for token_id, token in tokenizer.get_added_tokens_decoder().items()
    }
    return pa.array(
        [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)],
        pa.large_binary(),
    )


def _piece_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes.fromhex(piece[3:5])
    return (
        b""
        if model.is_unknown(piece_id) or model.is_control(piece_id)
        else piece.replace(SPACE_SIGN, " ").encode()
    )


class TokenAligner:
    """Aligns a byte-level BPE tokenizer (A) with a SentencePiece model (B). Neither adds a prefix space."""

    def __init__(self, a_definition: str, b_model: bytes):
        self._a = Encoder(a_definition, plain_specials=True)
        self._b = SentencePieceProcessor(model_proto=b_model + NO_DUMMY_PREFIX)
        if not self._a.keeps_bytes or self._b.normalize(
            NORMALIZER_PROBE
        ) != NORMALIZER_PROBE.replace(" ", SPACE_SIGN):
            raise InvalidSettings(
                "alignment needs a plain byte-level BPE and a SentencePiece model without normaliser"
            )
        b_tokens = [
            _piece_bytes(self._b, piece_id) for piece_id in range(self._b.vocab_size())
        ]
        self._tokens = _byte_level_tokens(a_definition), pa.array(
            b_tokens, pa.large_binary()
        )
        self._code_bytes = np.zeros(2 * max(map(len, self._tokens)), dtype=np.int32)
        for side, tokens in enumerate(self._tokens):
            self._code_bytes[side::2][: len(tokens)] = pc.binary_length(tokens)
        # B has no pre-tokenizer regex, but it cannot merge across two bytes that are never adjacent in its pieces.
        data, offsets = text_bytes(self._tokens[1])
        pair_starts = np.flatnonzero(np.diff(owners(offsets)) == 0)
        self._joinable = np.zeros((256, 256), dtype=bool)
        self._joinable[data[pair_starts], data[pair_starts + 1]] = True
        self._joinable[LINE_FEED] |= self._joinable[:, LINE_FEED].any()
        self._cache = PieceCache(self._align_pieces, MAX_CACHE_BYTES)

    def align(self, texts: pa.Array) -> Encoded:
        """Return each text's aligned stream, which contains `MISMATCH_CODE` if either side fails to round-trip."""
        return self._cache.encode(texts, self._cuts_in(texts))

    def token_ends(self, codes: np.ndarray) -> np.ndarray:
        """Return the end byte offset of each token in a stream of complete groups."""
        n_bytes = self._code_bytes.take(codes)
        is_b = (codes & 1).astype(bool)
        return np.where(is_b, np.cumsum(n_bytes * is_b), np.cumsum(n_bytes * ~is_b))

    def chunks(self, text: bytes, chunk_bytes: int) -> Iterator[tuple[str, int, int]]:
        """Split a text at multiples of `chunk_bytes`, even inside a token or a character.

        For each chunk, yield an excerpt and the chunk's byte offsets within it. The excerpt extends to the nearest
        safe split points, so it is tokenized as in the full text. A span without safe split points stays in one chunk.
        """
        data = np.frombuffer(text, np.uint8)
        candidates = np.flatnonzero(
            self._cuts_in(slice_strings(data, np.array([0, len(data)])))
        )
        # A split after a line feed depends on the split before it, which an excerpt ending there would lose.
        splits = np.unique(
            np.concatenate(
                [[0], candidates[data[candidates - 1] != LINE_FEED], [len(data)]]
            )
        )
        chunk_starts = np.arange(0, len(data), chunk_bytes)
        chunk_starts = chunk_starts[
            np.unique(
                np.searchsorted(splits, chunk_starts, "right"), return_index=True
            )[1]
        ].tolist()
        for low, high in zip(chunk_starts, [*chunk_starts[1:], len(data)]):
            start = int(splits[np.searchsorted(splits, low, "right") - 1])
            stop = int(splits[np.searchsorted(splits, high)])
            yield text[start:stop].decode(), low - start, high - start

    def fragment(self, codes: np.ndarray, start: int, stop: int) -> Fragment:
        """Build the fragment for a byte range from the aligned stream of an excerpt that contains it."""
        if (codes == MISMATCH_CODE).any():
            return Fragment(is_faithful=False)
        return Fragment.of(codes, self.token_ends(codes), start, stop)

    def _cuts_in(self, texts: pa.Array) -> np.ndarray:
        data = text_bytes(texts)[0]
        split_mask = self._a.cuts_in(texts)
        positions = np.flatnonzero(split_mask[1:])
        split_mask[
            positions[self._joinable[data[positions], data[positions + 1]]] + 1
        ] = False
        return split_mask

    def _align_pieces(self, pieces: pa.Array) -> Encoded:
        """Align each distinct piece independently, which is safe because both sides end a token where a piece ends."""
        b_ids = self._b.encode(pieces.to_pylist(), num_threads=1)
        b_encoding = np.fromiter(
            chain.from_iterable(b_ids), np.uint32
        ), lengths_to_offsets(list(map(len, b_ids)))
        encodings, is_lossless = (self._a.encode_pieces(pieces), b_encoding), np.ones(
            len(pieces), dtype=bool
        )
        for tokens, (ids, offsets) in zip(self._tokens, encodings):
            data, token_offsets = text_bytes(tokens.take(ids))
            decoded = slice_strings(data, token_offsets[offsets])
            is_lossless &= pc.equal(decoded, pieces).to_numpy(zero_copy_only=False)
        codes = [
            2 * ids[is_lossless[owners(offsets)]] + side
            for side, (ids, offsets) in enumerate(encodings)
        ]
        end_offsets = [
            np.cumsum(self._code_bytes.take(side_codes)) for side_codes in codes
        ]
        bounds = np.intersect1d(*end_offsets, assume_unique=True)
        stream = np.concatenate(codes)[
            np.argsort(
                np.searchsorted(bounds, np.concatenate(end_offsets)), kind="stable"
            )
        ]
        lengths = is_lossless * sum(np.diff(offsets) for _, offsets in encodings)
        return np.insert(
            stream, lengths_to_offsets(lengths)[:-1][~is_lossless], MISMATCH_CODE
        ), lengths_to_offsets(lengths + ~is_lossless)


def split_groups(codes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Split an aligned stream into two list arrays holding each group's A token ids and B token ids."""
    a_stops, b_stops = group_bounds(codes)
    return tuple(
        pa.ListArray.from_arrays(
            lengths_to_offsets(stops - starts).astype(np.int32),
            (codes[concat_ranges(starts, stops - starts)] >> 1).astype(np.int32),
        )
        for starts, stops in ((np.append(0, b_stops)[:-1], a_stops), (a_stops, b_stops))
    )
