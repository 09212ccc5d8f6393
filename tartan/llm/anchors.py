"""Executor-side text splitting that places identical byte windows in pieces with the same anchor.

The *anchor* of a window is its minimizer: the minimum hash of its fixed-length substrings, which depends only on the
window's bytes. Adjacent windows usually share an anchor, and a run of such windows is a *piece*.
"""

import numpy as np

from tartan.llm.text import GOLDEN, LOW_BYTE_MASKS, sliding_uint64, is_run_start

POSITION_MASK = np.uint64((1 << 32) - 1)
STEP_WINDOWS = 1 << 16


def _hash_substrings(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of `width` bytes."""
    covered = min(width, 8)
    hashes = (sliding_uint64(data) & LOW_BYTE_MASKS[covered]) * GOLDEN
    while covered < width:
        step = min(covered, width - covered)
        hashes ^= hashes >> 29
        hashes = (hashes[:-step] * GOLDEN + hashes[step:]) * GOLDEN
        covered += step
    return hashes[: len(data) - width + 1]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _find_anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and anchor of each window whose anchor position differs from the previous window's."""
    results = []
    for offset in range(0, len(data) - window + 1, STEP_WINDOWS):
        hashes = _hash_substrings(
            data[offset : offset + STEP_WINDOWS + window - 1], anchor_bytes
        )
        sort_keys = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        min_keys = _sliding_minimum(sort_keys, window - anchor_bytes + 1)
        changes = np.flatnonzero(is_run_start(min_keys))
        positions = (min_keys[changes] & POSITION_MASK).view(np.int64)
        results.append(
            (changes + offset, positions + offset, hashes[positions].view(np.int64))
        )
    starts, positions, anchors = map(np.concatenate, zip(*results))
    return starts[is_run_start(positions)], anchors[is_run_start(positions)]


def split_by_anchor(
    data: np.ndarray, offsets: np.ndarray, window: int, anchor_bytes: int
) -> dict[str, np.ndarray]:
    """Split texts of at least `window` bytes into pieces, returning text (its index), start, length, anchor and recurs.

    Every window belongs to exactly one piece. `recurs` is true if the anchor repeats within the piece, as in periodic
    text. Only such pieces can contain duplicate windows. No piece is longer than three windows.
    """
    changes, anchors = _find_anchor_changes(data, window, anchor_bytes)
    starts = np.union1d(changes, offsets[:-1])
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_idx + 1] - window + 1
    )
    starts, stops, anchors, text_idx = (
        values[starts < stops] for values in (starts, stops, anchors, text_idx)
    )

    is_piece_start = is_run_start(anchors) | is_run_start(text_idx)
    is_piece_start |= is_run_start(
        (starts - np.maximum.accumulate(starts * is_piece_start)) // window
    )
    first_idx = np.flatnonzero(is_piece_start)
    last_idx = np.append(first_idx[1:], len(starts)) - 1
    return {
        "text": text_idx[first_idx],
        "start": starts[first_idx] - offsets[text_idx[first_idx]],
        "length": stops[last_idx] - starts[first_idx] + window - 1,
        "anchor": anchors[first_idx],
        "recurs": last_idx > first_idx,
    }
