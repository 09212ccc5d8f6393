"""Executor-side helpers for vectorised tokenization and hashing of a batch of texts held in one flat byte array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Odd 64-bit multipliers: the golden ratio and the two constants of the SplitMix64 finaliser.
GOLDEN, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], dtype=np.uint64
)
RUN_BYTES = 1 << 20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode integer lists as little-endian uint32 binary values, which the JVM passes through without decoding."""
    buffers = pa.py_buffer((4 * offsets).astype(np.int64)), pa.py_buffer(
        np.ascontiguousarray(values, "<u4")
    )
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, *buffers]
    ).cast(pa.binary())


def from_binary(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `to_binary` into values and offsets. Nulls are treated as empty lists."""
    data, offsets = text_bytes(encoded)
    return np.require(data.view("<u4"), requirements="A"), offsets // 4


def runs_of(texts: pa.Array, chunk_bytes: int = RUN_BYTES) -> Iterator[slice]:
    """Yield slices that split a batch into chunks of whole texts of about `chunk_bytes`, to bound temporary memory."""
    _, offsets = text_bytes(texts)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the parent index of each element in a flattened list array with the given offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first is always true."""
    mask = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on every input bit."""
    values = values ^ (values >> 30)
    values *= MIX_FIRST
    values ^= values >> 27
    values *= MIX_SECOND
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values, split at `offsets`."""
    continues_run = np.zeros(len(mask) + 1, dtype=bool)
    np.logical_and(mask[1:], mask[:-1], out=continues_run[1:-1])
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def hash_tokens(
    data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each run of bytes selected by `token_mask`, and the token offsets of each text."""
    starts, ends = find_true_runs(token_mask, offsets)
    lengths = ends - starts
    blocks = sliding_uint64(data)
    hashes = mix64(
        blocks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_tokens = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_tokens] - 1) // 8
    token_indices = np.repeat(long_tokens, n_tail_blocks)
    block_offsets = 8 * concat_ranges(np.ones_like(long_tokens), n_tail_blocks)
    tail_blocks = (
        blocks[starts[token_indices] + block_offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[token_indices] - block_offsets, 8)]
    )
    np.add.at(
        hashes,
        token_indices,
        mix64(tail_blocks + block_offsets.view(np.uint64) * GOLDEN),
    )
    return hashes, np.searchsorted(starts, offsets)


def is_blank(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space and the control characters from tab to carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII letters, digits and non-ASCII UTF-8, except symbols in U+0080-U+00BF and U+2000-U+2FFF."""
    mask = (
        ((data | 0x20) - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        mask.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes),
            False,
            mode="clip",
        )
    return mask
