"""Executor-side helpers for word shingle sets and their parity sketches.

A parity sketch hashes a set's elements into buckets and XORs the elements in each bucket. Elements common to two sets
cancel, so the number of buckets in which two sketches differ is at most the size of the symmetric difference.
Two bucket widths are used. One-bit buckets give a compact sketch to compare by Hamming distance. 64-bit buckets,
called *segments*, serve as join keys: if two sets differ in at most k elements, then by the pigeonhole principle any
k + 1 segments of one set include at least one segment of the other.

Only sketches of equal length are comparable, so sets are sketched per size *band*. Band b covers pairs whose larger
set has at most 2^b elements, and a set is sketched for every band in which it could have a match.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tartan.errors import InvalidSettings
from tartan.llm.text import (
    GOLDEN,
    hash_tokens,
    is_blank,
    is_run_start,
    runs_of,
    mix64,
    text_bytes,
)

MIN_BAND = 5
BITS_PER_ELEMENT = 8


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts match if their `shingle_words`-word shingle sets have a Jaccard similarity of at least `percent` / 100.

    Results are exact at any threshold. Sketches prune candidate pairs effectively from about 70 percent upwards.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 1 <= self.percent <= 100:
            raise InvalidSettings(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the exact shingle set. Uses `bytes` methods to deliberately handle only ASCII case and whitespace."""
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def hashed_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's shingle set as sorted, deduplicated 64-bit hashes."""
        for chunk_slice in runs_of(texts):
            data, offsets = text_bytes(pc.ascii_lower(texts[chunk_slice]))
            word_hashes, word_offsets = hash_tokens(data, offsets, ~is_blank(data))
            shingles, short_text_hashes = word_hashes, {}
            for n_words in range(1, self.shingle_words):
                short_rows = np.flatnonzero(np.diff(word_offsets) == n_words)
                short_text_hashes.update(
                    zip(short_rows.tolist(), shingles[word_offsets[short_rows], None])
                )
                shingles = mix64(shingles[:-1]) + word_hashes[n_words:]
            for row, (start, stop) in enumerate(
                zip(word_offsets.tolist(), word_offsets[1:].tolist())
            ):
                row_hashes = np.sort(
                    short_text_hashes.get(
                        row, shingles[start : max(start, stop - self.shingle_words + 1)]
                    )
                )
                yield row_hashes[is_run_start(row_hashes)]

    def most_differences(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between a set of this size and any matching set."""
        return size * (100 - self.percent) // self.percent

    def may_link(self, n_differences: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Return whether sets that differ in at least `n_differences` elements can still meet the threshold."""
        return n_differences * (100 + self.percent) <= size_sums * (100 - self.percent)

    def bands(self, size: int) -> range:
        """Return the bands in which a set of this size can have a match. An empty set has none."""
        first_band, last_band = (
            max(MIN_BAND, (n - 1).bit_length())
            for n in (size, size * 100 // self.percent)
        )
        return range(first_band, last_band + 1) if size else range(0)

    def n_segments(self, band: int) -> int:
        """Return the segment count: at least twice the maximum difference, so matching sets share extra segments."""
        return max(2 * self.most_differences(1 << band), 2 << MIN_BAND)

    def segments(self, hashes: np.ndarray, band: int, min_segments: int) -> np.ndarray:
        """Return join keys for the non-empty segments in order, padded with empty segments up to `min_segments`."""
        buckets = np.zeros(self.n_segments(band), dtype=np.uint64)
        np.bitwise_xor.at(
            buckets,
            ((hashes >> 32) * np.uint64(len(buckets)) >> 32).view(np.int64),
            hashes,
        )
        indices = np.flatnonzero(buckets)
        if len(indices) < min_segments:
            indices = np.concatenate([indices, np.flatnonzero(buckets == 0)])[
                :min_segments
            ]
        return mix64(
            buckets[indices] + (indices.view(np.uint64) << 8 | np.uint64(band)) * GOLDEN
        ).view(np.int64)

    def leading_segments(self, hashes: np.ndarray, band: int) -> np.ndarray:
        """Return the first k + s segments for prefix filtering. Matching sets share at least s of them.

        k is the maximum size of the symmetric difference, and s is fixed per band.
        """
        prefix_length = self.most_differences(len(hashes)) + self.n_segments(band) // 16
        return self.segments(hashes, band, prefix_length)[:prefix_length]


def sketch_bytes(band: int) -> int:
    """Return the size in bytes of a bit sketch for this band."""
    return (BITS_PER_ELEMENT << band) // 8


def bit_sketch(hashes: np.ndarray, band: int) -> bytes:
    """Build a parity sketch in which each element flips one bit."""
    n_bits = 8 * sketch_bytes(band)
    flip_counts = np.bincount(
        (hashes & np.uint64(n_bits - 1)).view(np.int64), minlength=n_bits
    )
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def hamming_distances(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between `sketch` and each row of `others`."""
    return np.bitwise_count(others ^ sketch).sum(axis=1, dtype=np.int64)
