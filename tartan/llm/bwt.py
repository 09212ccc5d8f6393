"""Executor-side Burrows-Wheeler transforms (BWT) of string shards, merged by interleave refinement.

A BWT has one *row* per suffix of its shard, in sorted order. Merging preserves that order and only computes the
*interleave*: how the shards' rows alternate in the global suffix order (Holt and McMillan 2014). Rows that share
their first h symbols form a block, and each pass splits the blocks by the block of the row h symbols ahead.
The split points give the longest common prefixes (LCP; Egidi and Manzini 2017). Here h starts at the seven symbols
that fit in one 64-bit key and doubles with every pass, so 200 symbols take six passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tartan.llm.text import is_run_start, lengths_to_offsets

SYMBOL_BITS, SYMBOLS_PER_KEY = 9, 7


@dataclass(frozen=True)
class BurrowsWheelerTransform:
    """The BWT of one shard: the byte preceding each row's suffix, plus each string's start row and length.

    Every string ends in a terminator that sorts before all bytes. It is the preceding symbol of the `start_rows`.
    """

    preceding: np.ndarray
    start_rows: np.ndarray
    lengths: np.ndarray


class _SuffixOrder:
    """An incrementally refined suffix order. Each block of tied rows is identified by its first position."""

    def __init__(self, n_rows: int):
        self.rows = np.arange(n_rows)
        self.block = np.zeros(n_rows, dtype=np.int64)
        self.tied = self._tied_places = np.arange(n_rows)

    def split(
        self, keys: np.ndarray, sort_kind: str, is_final: np.ndarray | None = None
    ) -> None:
        """Sort the `tied` rows by `keys`, which must preserve block order. Rows marked `is_final` never tie."""
        order = np.argsort(keys, kind=sort_kind)
        rows = self.tied[order]
        is_boundary = is_run_start(keys[order])
        if is_final is not None:
            is_boundary |= is_final[order]
        self.rows[self._tied_places], self.block[rows] = rows, np.maximum.accumulate(
            self._tied_places * is_boundary
        )
        is_boundary[:-1] &= is_boundary[1:]
        still_tied = np.flatnonzero(~is_boundary)
        self.tied, self._tied_places = rows[still_tied], self._tied_places[still_tied]


def transform(data: np.ndarray, offsets: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard of non-empty strings, sorting suffixes by prefix doubling."""
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
    size = len(symbols)
    keys = np.zeros(size, dtype=np.int64)
    for shift in range(SYMBOLS_PER_KEY):
        keys <<= SYMBOL_BITS
        keys[: max(size - shift, 0)] |= symbols[shift:]
    suffixes = _SuffixOrder(size)
    depth = SYMBOLS_PER_KEY
    while len(suffixes.tied):
        suffixes.split(keys, "quicksort")
        # Positions past the end are clipped to the last terminator, which sorts first.
        keys = (suffixes.block[suffixes.tied] << 32) + suffixes.block.take(
            suffixes.tied + depth, mode="clip"
        )
        depth *= 2
    lengths = np.diff(offsets)
    preceding = (symbols[suffixes.rows - 1] - 1).astype(np.uint8)
    return BurrowsWheelerTransform(
        preceding, suffixes.block[lengths_to_offsets(lengths + 1)[:-1]], lengths
    )


class MergedTransform:
    """Multiple BWTs merged on at least their first `depth` symbols. Rows and strings are numbered in shard order."""

    def __init__(self, shards: Sequence[BurrowsWheelerTransform], depth: int):
        row_offsets = lengths_to_offsets(
            np.array([len(shard.preceding) for shard in shards])
        )
        self.lengths = np.concatenate([shard.lengths for shard in shards])
        self._start_rows = np.concatenate(
            [shard.start_rows + offset for shard, offset in zip(shards, row_offsets)]
        )
        self._next_row, self._openings, jump = map(
            np.concatenate, zip(*map(self._decode, shards, row_offsets))
        )

        # Keys form one sorted run per shard and block, so the stable sort only has to merge these runs.
        # A row that has reached its terminator is final: no common prefix extends past the end of a string.
        order = _SuffixOrder(row_offsets[-1])
        order.split(
            self._openings,
            "stable",
            is_final=self._openings & ((1 << SYMBOL_BITS) - 1) == 0,
        )
        self._levels = []
        while SYMBOLS_PER_KEY << len(self._levels) <= depth:
            block = order.block.copy()
            half_jump = jump
            jump = jump.copy()
            self._levels.append((block, half_jump))
            order.split(
                (block[order.tied] << 32) + block[half_jump[order.tied]], "stable"
            )
            jump[order.tied] = half_jump[half_jump[order.tied]]
        self._levels.append((order.block, jump))
        self.interleave = order.rows

    @staticmethod
    def _decode(
        shard: BurrowsWheelerTransform, row_offset: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return, per row, the row one symbol ahead, its packed seven-symbol prefix and the row after that prefix."""
        symbols = shard.preceding.astype(np.uint16) + 1
        symbols[shard.start_rows] = 0
        # Inverse LF mapping: the k-th row starting with a symbol is followed by the k-th row preceded by that symbol.
        next_row = np.argsort(symbols, kind="stable")
        first_symbols = symbols[next_row]
        next_row[: len(shard.lengths)] = np.arange(len(shard.lengths))
        prefix_keys = first_symbols.astype(np.int64)
        jump = next_row
        for _ in range(1, SYMBOLS_PER_KEY):
            prefix_keys <<= SYMBOL_BITS
            prefix_keys |= first_symbols[jump]
            jump = next_row[jump]
        return next_row + row_offset, prefix_keys, jump + row_offset

    def common_prefixes(self, limit: int) -> np.ndarray:
        """Return the interleave's LCP array: the leading bytes each suffix shares with the previous one, up to `limit`.

        Starting at the deepest level, two rows in the same block both advance by that level's depth. Their packed
        prefix keys give the remaining length.
        """
        prev_rows = self.interleave[:-1].copy()
        curr_rows = self.interleave[1:].copy()
        lengths = np.zeros(len(prev_rows), dtype=np.int32)
        pairs = [np.arange(len(prev_rows))]
        for block, _ in self._levels:
            pairs.append(pairs[-1].compress(block[curr_rows[pairs[-1]]] <= pairs[-1]))
        for level, (block, jump) in reversed(list(enumerate(self._levels))):
            candidates = pairs[level + 1]
            matches = candidates.compress(
                block[prev_rows[candidates]] == block[curr_rows[candidates]]
            )
            lengths[matches] += SYMBOLS_PER_KEY << level
            prev_rows[matches], curr_rows[matches] = (
                jump[prev_rows[matches]],
                jump[curr_rows[matches]],
            )
        prefix_keys = self._openings[prev_rows]
        diff_bits = prefix_keys ^ self._openings[curr_rows]
        for shift in range(0, SYMBOLS_PER_KEY * SYMBOL_BITS, SYMBOL_BITS):
            lengths += (diff_bits < 1 << shift) & (
                prefix_keys & ((1 << SYMBOL_BITS) - 1 << shift) > 0
            )
        return np.concatenate([[0], np.minimum(lengths, limit)])

    def repeated_rows(self, length: int, weights: np.ndarray) -> np.ndarray:
        """Return a boolean mask, one row per string, of the positions where a duplicate `length`-byte substring starts.

        `weights` is each string's occurrence count. Suffixes sharing `length` bytes form an interval of the interleave.
        """
        interval_by_row = np.empty(len(self.interleave), dtype=np.int64)
        interval_by_row[self.interleave] = np.cumsum(
            self.common_prefixes(length) < length
        )
        n_starts = self.lengths - length + 1
        rows = [self._start_rows]
        for _ in range(1, n_starts.max()):
            rows.append(self._next_row[rows[-1]])
        intervals = interval_by_row[np.stack(rows, axis=1)]
        in_bounds = np.arange(len(rows)) < n_starts[:, None]
        occurrences = np.bincount(
            intervals.ravel(), (in_bounds * weights[:, None]).ravel()
        )
        return in_bounds & (occurrences[intervals] > 1)
